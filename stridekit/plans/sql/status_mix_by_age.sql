WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
j AS (SELECT c.order_status,
             CASE WHEN date_diff('day', u.registration_date, CAST(c.create_time AS DATE))
                       >= 0.88 * date_diff('day', u.registration_date, DATE '2026-01-15')
                  THEN 'recent' ELSE 'older' END AS bucket
      FROM cur c JOIN shop_users u USING (user_id)
      WHERE c.create_time < TIMESTAMP '2026-01-15 00:00:00'),
g AS (SELECT bucket, order_status, count(*) AS orders FROM j GROUP BY 1, 2)
SELECT bucket, order_status, orders, orders / sum(orders) OVER (PARTITION BY bucket) AS share FROM g
