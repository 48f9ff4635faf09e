WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
m AS (SELECT date_trunc('month', create_time)::DATE AS month, sum(amount) AS gmv FROM paid GROUP BY 1)
SELECT m.month, m.gmv, p.gmv AS prev_gmv,
       CAST(m.gmv AS DOUBLE) / nullif(CAST(p.gmv AS DOUBLE), 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
