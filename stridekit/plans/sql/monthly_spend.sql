SELECT trim(platform) AS platform, date_trunc('month', campaign_date)::DATE AS month, count(*) AS campaigns,
       sum(spend) AS spend, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS roi,
       month(campaign_date) IN (6, 11) AS is_promo_month
FROM ad_campaigns GROUP BY 1, 2, month(campaign_date)
