WITH r AS (SELECT trim(platform) AS platform, CAST(spend AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y,
                  ln(CAST(spend AS DOUBLE) + 1) AS l FROM ad_campaigns WHERE revenue IS NOT NULL)
SELECT platform, count(*) AS campaigns, sum(y * l) / sum(l * l) AS coef_a, avg(x) AS mean_spend,
       (sum(y * l) / sum(l * l)) / (avg(x) + 1) AS marginal_at_mean FROM r GROUP BY 1
