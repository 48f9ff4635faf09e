WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
o AS (SELECT DISTINCT user_id, create_time AS order_time, event_date AS order_date FROM ev WHERE action = 'place_order'),
p AS (SELECT DISTINCT user_id, event_date FROM ev WHERE action = 'pay')
SELECT o.user_id, o.order_time, o.order_date,
       CASE WHEN p.user_id IS NULL THEN 0 ELSE 1 END AS is_paid
FROM o LEFT JOIN p ON p.user_id = o.user_id AND p.event_date = o.order_date
