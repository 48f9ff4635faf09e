WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT DISTINCT user_id, date_trunc('month', create_time)::DATE AS m FROM cur
         WHERE order_status IN ('paid', 'shipped', 'completed')),
c AS (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM shop_users),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, p.m) AS INTEGER) AS months_since,
             count(*) AS active_users
      FROM paid p JOIN c USING (user_id)
      WHERE date_diff('month', c.cohort_month, p.m) >= 0 GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_users, a.active_users,
       a.active_users / s.cohort_users AS retention
FROM a JOIN s USING (cohort_month)
