WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
s AS (SELECT user_id, sum(amount) AS spend FROM paid GROUP BY 1)
SELECT CASE WHEN spend >= 2000 THEN 'high' WHEN spend >= 500 THEN 'mid' ELSE 'low' END AS tier,
       count(*) AS users, sum(spend) AS total_spend
FROM s GROUP BY 1
