WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay'))
SELECT event_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN action = 'pay' THEN user_id END) AS paying_users,
       count(DISTINCT CASE WHEN action = 'pay' THEN user_id END) / count(DISTINCT user_id) AS pay_rate
FROM ev GROUP BY event_date
