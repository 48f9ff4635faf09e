SELECT date_trunc('month', sale_date)::DATE AS month,
  coalesce(sum(sales_volume) FILTER (WHERE trim(platform) = '天猫'), 0) AS units_tmall,
  coalesce(sum(sales_volume) FILTER (WHERE trim(platform) = '京东'), 0) AS units_jd,
  coalesce(sum(sales_volume) FILTER (WHERE trim(platform) = '得物'), 0) AS units_dewu,
  coalesce(sum(sales_volume) FILTER (WHERE trim(platform) = '抖音'), 0) AS units_douyin,
  sum(sales_volume) AS total_units
FROM sales_data GROUP BY 1
