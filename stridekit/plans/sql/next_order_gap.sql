WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed'))
SELECT order_id, user_id, create_time,
       lead(order_id) OVER w AS next_order_id,
       CAST(date_diff('day', CAST(create_time AS DATE), CAST(lead(create_time) OVER w AS DATE)) AS INTEGER) AS days_to_next
FROM paid WINDOW w AS (PARTITION BY user_id ORDER BY create_time, order_id)
