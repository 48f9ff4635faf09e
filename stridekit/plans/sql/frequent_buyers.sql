WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed'))
SELECT user_id, count(*) AS paid_orders, sum(amount) AS total_amount
FROM paid GROUP BY user_id HAVING count(*) >= 3
