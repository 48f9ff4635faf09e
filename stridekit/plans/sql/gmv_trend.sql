WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
d AS (SELECT CAST(create_time AS DATE) AS order_date, count(*) AS paid_orders, sum(amount) AS gmv FROM paid GROUP BY 1),
cal AS (SELECT CAST(t AS DATE) AS order_date FROM generate_series(
          (SELECT CAST(min(order_date) AS TIMESTAMP) FROM d), (SELECT CAST(max(order_date) AS TIMESTAMP) FROM d), INTERVAL 1 DAY) g(t)),
full_ AS (SELECT c.order_date, coalesce(d.paid_orders, 0) AS paid_orders, coalesce(d.gmv, 0) AS gmv
          FROM cal c LEFT JOIN d USING (order_date)),
tr AS (SELECT order_date, paid_orders, gmv, lag(gmv) OVER (ORDER BY order_date) AS prev_gmv FROM full_)
SELECT order_date, paid_orders, gmv, prev_gmv,
       CAST(gmv AS DOUBLE) / nullif(CAST(prev_gmv AS DOUBLE), 0) - 1 AS change FROM tr
