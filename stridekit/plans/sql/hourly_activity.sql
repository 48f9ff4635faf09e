WITH ev AS (
  SELECT DISTINCT id, user_id, lower(trim(action)) AS action, create_time,
         CAST(create_time AS DATE) AS event_date
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT hour(create_time) AS hour, count(*) AS events FROM ev GROUP BY 1)
SELECT h.hour, coalesce(c.events, 0) AS events,
       coalesce(c.events, 0) / (SELECT count(*) FROM ev) AS share
FROM h LEFT JOIN c USING (hour)
