WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
s AS (SELECT user_id, CAST(date_trunc('month', create_time) AS DATE) AS month, sum(amount) AS spend
      FROM cur WHERE order_status IN ('paid', 'shipped', 'completed') GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
pairs AS (SELECT m.month, u.user_id, n.spend AS now, p.spend AS before,
                 EXISTS (SELECT 1 FROM s e WHERE e.user_id = u.user_id AND e.month < m.month) AS known
          FROM months m CROSS JOIN (SELECT DISTINCT user_id FROM s) u
          LEFT JOIN s n ON n.user_id = u.user_id AND n.month = m.month
          LEFT JOIN s p ON p.user_id = u.user_id AND p.month = m.month - INTERVAL 1 MONTH
          WHERE n.spend IS NOT NULL OR p.spend IS NOT NULL),
named AS (SELECT month, coalesce(now, 0) - coalesce(before, 0) AS change,
                 CASE WHEN now IS NULL THEN 'lost' WHEN NOT known THEN 'new' WHEN before IS NULL THEN 'returned'
                      WHEN now >= before THEN 'more' ELSE 'less' END AS movement FROM pairs)
SELECT m.month, k.movement, count(n.month) AS customers, coalesce(sum(n.change), 0) AS gmv_change
FROM months m CROSS JOIN (VALUES ('new'), ('returned'), ('more'), ('less'), ('lost')) k(movement)
LEFT JOIN named n ON n.month = m.month AND n.movement = k.movement GROUP BY 1, 2
