WITH cm AS (
  SELECT trim(platform) AS platform, count(*) AS campaigns, sum(spend) AS spend,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(conversions) AS conversions,
         sum(revenue) AS revenue
  FROM ad_campaigns GROUP BY 1),
cmr AS (
  SELECT *, clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS cvr,
         CAST(spend AS DOUBLE) / nullif(clicks, 0) AS cpc, CAST(spend AS DOUBLE) / nullif(conversions, 0) AS cpa,
         CAST(revenue AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS roi,
         CAST(revenue AS DOUBLE) / nullif(conversions, 0) AS arpu
  FROM cm)
SELECT * FROM cmr
