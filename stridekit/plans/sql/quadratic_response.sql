WITH fr AS (SELECT trim(platform) AS platform, CAST(spend AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y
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
              CASE WHEN a < 0 THEN -b / (2 * a) END AS saturation_spend FROM fit)
SELECT platform, campaigns, distinct_spends, a, b, c FROM fit
