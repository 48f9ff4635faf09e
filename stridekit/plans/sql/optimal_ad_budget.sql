WITH p AS (SELECT trim(platform) AS platform, count(*) AS campaigns, sum(spend) AS current_spend,
                  sum(CAST(revenue AS DOUBLE) * ln(CAST(spend AS DOUBLE) + 1)) FILTER (revenue IS NOT NULL)
                    / nullif(sum(ln(CAST(spend AS DOUBLE) + 1) ^ 2) FILTER (revenue IS NOT NULL), 0) AS a
           FROM ad_campaigns GROUP BY 1),
-- Marginal return if exactly the platforms from this one up shared the budget.
m AS (SELECT max((SELECT sum(q.campaigns * q.a) / (sum(q.campaigns) + (SELECT CAST(sum(spend) AS DOUBLE) FROM ad_campaigns))
                  FROM p q WHERE q.a >= p.a)) AS m FROM p WHERE a > 0),
b AS (SELECT p.*, CASE WHEN m IS NULL THEN NULL WHEN a > 0 THEN greatest(campaigns * (a / m - 1), 0) ELSE 0 END AS budget FROM p, m)
SELECT platform, campaigns, current_spend, budget, campaigns * a * ln(CAST(current_spend AS DOUBLE) / campaigns + 1) AS forecast_now,
       campaigns * a * ln(budget / campaigns + 1) AS forecast_new, a / (budget / campaigns + 1) AS marginal_return
FROM b
