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
  FROM cm),
fr AS (SELECT trim(platform) AS platform, CAST(spend AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y
       FROM ad_campaigns WHERE revenue IS NOT NULL),
fs AS (SELECT platform, count(*) AS campaigns, count(DISTINCT x) AS distinct_spends, avg(x) AS mu FROM fr GROUP BY 1),
fm AS (SELECT platform, count(*) AS s0, sum((x - mu) ^ 2) AS s2, sum((x - mu) ^ 3) AS s3, sum((x - mu) ^ 4) AS s4,
              sum(y) AS t0, sum((x - mu) * y) AS t1, sum((x - mu) ^ 2 * y) AS t2
       FROM fr JOIN fs USING (platform) GROUP BY 1),
fd AS (SELECT fs.*, s4 * s2 * s0 - s3 * s3 * s0 - s2 * s2 * s2 AS det,
              t2 * s2 * s0 - s3 * t1 * s0 - s2 * s2 * t0 AS da,
              s4 * t1 * s0 - t2 * s3 * s0 + s2 * s3 * t0 - s2 * s2 * t1 AS db,
              s4 * s2 * t0 - s3 * s3 * t0 + s3 * s2 * t1 - t2 * s2 * s2 AS dc
       FROM fs JOIN fm USING (platform)),
fit AS (SELECT platform, campaigns, distinct_spends, mu AS mean_spend,
               CASE WHEN distinct_spends >= 3 THEN da / det END AS a,
               CASE WHEN distinct_spends >= 3 THEN db / det - 2 * (da / det) * mu END AS b,
               CASE WHEN distinct_spends >= 3 THEN (da / det) * mu * mu - (db / det) * mu + dc / det END AS c
        FROM fd),
mr AS (SELECT platform, mean_spend, 2 * a * mean_spend + b AS marginal_roi,
              CASE WHEN a < 0 THEN (1 - b) / (2 * a) END AS break_even_spend,
              CASE WHEN a < 0 THEN -b / (2 * a) END AS saturation_spend FROM fit),
ab AS (SELECT c.platform, c.roi, mr.marginal_roi, c.spend AS current_spend, coalesce(c.roi, 0) AS r,
              greatest(coalesce(mr.marginal_roi, 0), 0) AS mm
       FROM cmr c LEFT JOIN mr USING (platform)),
aw AS (SELECT *, CASE WHEN sum(mm) OVER () > 0 THEN 0.6 * r / sum(r) OVER () + 0.4 * mm / sum(mm) OVER ()
                      ELSE r / sum(r) OVER () END AS weight,
              sum(current_spend) OVER () AS total FROM ab),
ax AS (SELECT *, CAST(round(CAST(total AS DOUBLE) * weight, 2) AS DECIMAL(22, 2)) AS b0 FROM aw),
alloc AS (SELECT platform, roi, marginal_roi, weight, current_spend, total,
                 CASE WHEN row_number() OVER (ORDER BY weight DESC, platform) = 1 THEN b0 + (total - sum(b0) OVER ())
                      ELSE b0 END AS budget FROM ax),
o AS (SELECT CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS current_roi FROM ad_campaigns),
p AS (SELECT sum(CAST(budget AS DOUBLE) * coalesce(roi, 0)) AS projected_revenue, sum(budget) AS total FROM alloc)
SELECT current_roi, projected_revenue, projected_revenue / nullif(CAST(total AS DOUBLE), 0) AS projected_roi,
       (projected_revenue / nullif(CAST(total AS DOUBLE), 0)) / nullif(current_roi, 0) - 1 AS uplift
FROM o, p
