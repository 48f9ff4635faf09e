WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1)
SELECT (SELECT count(*) FROM shop_users) AS users, (SELECT count(*) FROM cur) AS orders,
       (SELECT count(DISTINCT user_id) FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')) AS paying_users,
       (SELECT count(*) FROM user_activities) AS promotion_rows
