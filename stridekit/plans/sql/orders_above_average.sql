WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed'))
SELECT order_id, user_id, amount, (SELECT avg(CAST(amount AS DOUBLE)) FROM paid) AS avg_amount
FROM paid WHERE amount > (SELECT avg(CAST(amount AS DOUBLE)) FROM paid)
