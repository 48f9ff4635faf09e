WITH ev AS (
  SELECT DISTINCT id, user_id FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay'))
SELECT (SELECT count(*) FROM ev) AS events,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS orders,
       (SELECT count(DISTINCT user_id) FROM ev) AS active_users
