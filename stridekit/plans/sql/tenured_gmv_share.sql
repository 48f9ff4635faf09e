WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
j AS (SELECT p.create_time, p.amount,
             date_diff('day', u.registration_date, CAST(p.create_time AS DATE)) >= 180 AS tenured
      FROM paid p LEFT JOIN shop_users u USING (user_id))
SELECT date_trunc('month', create_time)::DATE AS month, sum(amount) AS gmv,
       coalesce(sum(amount) FILTER (WHERE tenured), 0) AS tenured_gmv,
       CAST(coalesce(sum(amount) FILTER (WHERE tenured), 0) AS DOUBLE) / nullif(CAST(sum(amount) AS DOUBLE), 0) AS tenured_share
FROM j GROUP BY 1
