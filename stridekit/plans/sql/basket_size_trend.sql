WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
joined AS (
  SELECT date_trunc('month', p.create_time) AS month, p.order_id, p.amount, coalesce(l.quantity, 1) AS quantity
  FROM paid p JOIN order_lines l ON l.order_id = p.order_id),
amounts AS (SELECT month, avg(amount) AS avg_amount FROM (SELECT DISTINCT month, order_id, amount FROM joined) GROUP BY 1)
SELECT CAST(month AS DATE) AS month, count(DISTINCT order_id) AS orders, count(*) / count(DISTINCT order_id) AS avg_lines,
       sum(quantity) / count(DISTINCT order_id) AS avg_units, any_value(avg_amount) AS avg_amount
FROM joined JOIN amounts USING (month) GROUP BY month
