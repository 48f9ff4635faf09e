WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
s AS (SELECT * FROM (VALUES (1, 'view'), (2, 'add_to_cart'), (3, 'place_order'), (4, 'pay')) v(step_no, step)),
u AS (SELECT s.step_no, s.step, count(DISTINCT (ev.user_id, ev.event_date)) AS units
      FROM s LEFT JOIN ev ON ev.action = s.step GROUP BY 1, 2)
SELECT step_no, step, units,
       units / nullif(lag(units) OVER (ORDER BY step_no), 0) AS step_rate,
       units / nullif(first_value(units) OVER (ORDER BY step_no), 0) AS overall_rate
FROM u
