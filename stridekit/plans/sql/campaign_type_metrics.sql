WITH c AS (SELECT * REPLACE (trim(platform) AS platform, trim(campaign_type) AS campaign_type) FROM ad_campaigns),
whole AS (SELECT platform, sum(spend) AS all_spend FROM c GROUP BY 1),
cells AS (
  SELECT platform, campaign_type, count(*) AS campaigns, sum(spend) AS spend, sum(impressions) AS impressions,
         sum(clicks) AS clicks, sum(conversions) AS conversions, sum(revenue) AS revenue
  FROM c GROUP BY 1, 2)
SELECT cells.*, clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS cvr,
       CAST(spend AS DOUBLE) / nullif(clicks, 0) AS cpc, CAST(spend AS DOUBLE) / nullif(conversions, 0) AS cpa,
       CAST(revenue AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS roi,
       CAST(revenue AS DOUBLE) / nullif(conversions, 0) AS arpu,
       CAST(spend AS DOUBLE) / nullif(CAST(all_spend AS DOUBLE), 0) AS spend_share
FROM cells JOIN whole ON cells.platform IS NOT DISTINCT FROM whole.platform
