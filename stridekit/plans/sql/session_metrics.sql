WITH ev AS (
  SELECT DISTINCT id, session_id, user_id, trim(platform) AS platform,
         lower(trim(action)) AS action, create_time
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay') AND session_id IS NOT NULL)
SELECT session_id, min(user_id) AS user_id, min(platform) AS platform,
       min(create_time) AS start_time, max(create_time) AS end_time, count(*) AS events,
       CAST(epoch(max(create_time)) - epoch(min(create_time)) AS BIGINT) AS duration_seconds,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN bool_or(action = 'pay') THEN 1 ELSE 0 END AS has_pay
FROM ev GROUP BY session_id
