WITH d AS (SELECT DISTINCT id, create_time FROM user_behavior)
SELECT id, row_number() OVER (ORDER BY create_time, id) AS seq FROM d
