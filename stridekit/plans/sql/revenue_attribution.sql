WITH c AS (SELECT conversion_id, user_id, conversion_time, coalesce(amount, 0) AS amount FROM ad_conversions),
j AS (SELECT c.conversion_id, c.amount, trim(t.touchpoint) AS channel, t.event_time, t.id,
             0.5 ^ (date_diff('day', t.event_time, c.conversion_time) / 7.0) AS w
      FROM c JOIN attribution_data t ON t.user_id = c.user_id AND t.touchpoint IS NOT NULL
       AND date_diff('day', t.event_time, c.conversion_time) BETWEEN 0 AND 30),
credit AS (SELECT channel, CASE WHEN row_number() OVER (o ORDER BY event_time DESC, id DESC) = 1 THEN amount ELSE 0 END AS lc,
                  CAST(amount AS DOUBLE) * w / sum(w) OVER (o) AS td, 0 AS spend
           FROM j WINDOW o AS (PARTITION BY conversion_id)
           UNION ALL SELECT NULL, amount, amount, 0 FROM c WHERE conversion_id NOT IN (SELECT conversion_id FROM j)
           UNION ALL SELECT trim(platform), 0, 0, spend FROM ad_campaigns)
SELECT channel, sum(lc) AS last_click_revenue, sum(td) AS time_decay_revenue, sum(spend) AS spend,
       CAST(sum(lc) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS last_click_roi,
       sum(td) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS time_decay_roi
FROM credit GROUP BY channel
