WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
o AS (SELECT row_number() OVER u = 1 AS first_order, CAST(create_time AS DATE) AS day, lead(CAST(create_time AS DATE)) OVER u AS next
      FROM cur WHERE order_status IN ('paid', 'shipped', 'completed') AND create_time < DATE '2026-01-15'
      WINDOW u AS (PARTITION BY user_id ORDER BY create_time, order_id)),
w AS (SELECT first_order, next IS NOT NULL AS ended, date_diff('day', day, coalesce(next, DATE '2026-01-15')) AS days FROM o),
d AS (SELECT first_order, days, count(*) AS waits, count(*) FILTER (ended) AS reordered FROM w GROUP BY 1, 2),
r AS (SELECT *, sum(waits) OVER (PARTITION BY first_order ORDER BY days DESC) AS at_risk FROM d),
e AS (SELECT * FROM r WHERE reordered > 0)
SELECT e.first_order, CAST(e.days AS INT) AS days, CAST(e.at_risk AS BIGINT) AS at_risk, e.reordered,
       1 - product(1 - l.reordered / CAST(l.at_risk AS DOUBLE)) AS share_reordered
FROM e JOIN e l ON l.first_order = e.first_order AND l.days <= e.days GROUP BY 1, 2, 3, 4
