WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay'))
SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE action = 'place_order') AS orders,
       count(*) FILTER (WHERE action = 'pay') AS pays
FROM ev GROUP BY user_id
