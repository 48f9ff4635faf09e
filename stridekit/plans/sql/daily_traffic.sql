WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay'))
SELECT event_date, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) / count(DISTINCT user_id) AS pv_per_uv
FROM ev GROUP BY event_date
