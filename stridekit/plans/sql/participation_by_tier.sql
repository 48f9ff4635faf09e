WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
c AS (SELECT user_id, count(*) AS c FROM paid GROUP BY 1),
inv AS (SELECT user_id, activity_id, max(CASE WHEN coalesce(is_participated, 0) = 1 THEN 1 ELSE 0 END) AS joined
        FROM user_activities GROUP BY 1, 2),
pi AS (SELECT user_id, count(*) AS inv, sum(joined) AS joined FROM inv GROUP BY 1),
u AS (SELECT u.user_id, coalesce(c.c, 0) AS c, pi.inv, pi.joined
      FROM shop_users u LEFT JOIN c USING (user_id) LEFT JOIN pi USING (user_id))
SELECT CASE WHEN c >= 8 THEN '8+' WHEN c >= 4 THEN '4-7' WHEN c >= 1 THEN '1-3' ELSE '0' END AS tier,
       count(*) AS users, coalesce(sum(inv), 0) AS invitations,
       sum(joined) / nullif(sum(inv), 0) AS participation_rate
FROM u GROUP BY 1
