WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
d AS (SELECT event_date, count(*) AS pv FROM ev GROUP BY 1),
t AS (SELECT CASE WHEN month(event_date) = 11 AND day(event_date) = 11 THEN 'double_11'
                  WHEN month(event_date) = 12 AND day(event_date) = 12 THEN 'double_12'
                  WHEN day(event_date) = 1 THEN 'month_start'
                  WHEN isodow(event_date) IN (6, 7) THEN 'weekend'
                  ELSE 'weekday' END AS day_type, pv FROM d),
g AS (SELECT day_type, count(*) AS days, avg(pv) AS avg_pv FROM t GROUP BY 1)
SELECT day_type, days, avg_pv,
       avg_pv / nullif((SELECT avg_pv FROM g WHERE day_type = 'weekday'), 0) AS uplift
FROM g
