WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
u AS (SELECT user_id, count(*) AS n FROM paid GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS repurchase_rate
FROM u
