SELECT count(*) AS campaigns, sum(spend) AS spend, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS roi FROM ad_campaigns
