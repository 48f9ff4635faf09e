WITH cells AS (SELECT p.category_id, trim(s.platform) AS platform, s.sale_date, s.sales_volume, s.sales_amount
          FROM sales_data s LEFT JOIN products p USING (product_id))
SELECT category_id, platform, grouping(category_id) = 1 AS all_categories, grouping(platform) = 1 AS all_platforms,
       sum(sales_amount) AS revenue, sum(sales_volume) AS units
FROM cells GROUP BY CUBE (category_id, platform)
