WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
units AS (
  SELECT user_id, event_date,
         bool_or(action = 'view') AS h1, bool_or(action = 'add_to_cart') AS h2,
         bool_or(action = 'place_order') AS h3, bool_or(action = 'pay') AS h4,
         min(create_time) FILTER (WHERE action = 'view') AS t1
  FROM ev GROUP BY 1, 2),
c2 AS (SELECT u.user_id, u.event_date, min(e.create_time) AS t2 FROM units u
       JOIN ev e ON e.user_id = u.user_id AND e.event_date = u.event_date
        AND e.action = 'add_to_cart' AND e.create_time >= u.t1 GROUP BY 1, 2),
c3 AS (SELECT u.user_id, u.event_date, min(e.create_time) AS t3 FROM c2 u
       JOIN ev e ON e.user_id = u.user_id AND e.event_date = u.event_date
        AND e.action = 'place_order' AND e.create_time >= u.t2 GROUP BY 1, 2),
c4 AS (SELECT u.user_id, u.event_date, min(e.create_time) AS t4 FROM c3 u
       JOIN ev e ON e.user_id = u.user_id AND e.event_date = u.event_date
        AND e.action = 'pay' AND e.create_time >= u.t3 GROUP BY 1, 2),
r AS (
  SELECT 1 AS step_no, 'view' AS step, (SELECT count(*) FROM units WHERE h1) AS ru,
         (SELECT count(*) FROM units WHERE t1 IS NOT NULL) AS ro
  UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM units WHERE h1 AND h2), (SELECT count(*) FROM c2)
  UNION ALL SELECT 3, 'place_order', (SELECT count(*) FROM units WHERE h1 AND h2 AND h3), (SELECT count(*) FROM c3)
  UNION ALL SELECT 4, 'pay', (SELECT count(*) FROM units WHERE h1 AND h2 AND h3 AND h4), (SELECT count(*) FROM c4))
SELECT step_no, step, ru AS reached_unordered, ro AS reached_ordered,
       ru / nullif(first_value(ru) OVER (ORDER BY step_no), 0) AS rate_unordered,
       ro / nullif(first_value(ro) OVER (ORDER BY step_no), 0) AS rate_ordered
FROM r
