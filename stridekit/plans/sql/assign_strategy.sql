WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
pb AS (SELECT * FROM paid WHERE create_time < TIMESTAMP '2026-01-15 00:00:00'),
rfm AS (SELECT user_id, date_diff('day', max(CAST(create_time AS DATE)), DATE '2026-01-15') AS recency_days,
               count(*) AS frequency, sum(amount) AS monetary FROM pb GROUP BY 1),
mix AS (SELECT o.user_id,
               sum(CASE WHEN p.category_id = 1 THEN l.price * coalesce(l.quantity, 1) END) AS socks_spend,
               sum(CASE WHEN p.category_id > 1 THEN l.price * coalesce(l.quantity, 1) END) AS apparel_spend,
               count(DISTINCT p.category_id) AS categories
        FROM order_lines l JOIN pb o ON o.order_id = l.order_id
        LEFT JOIN products p ON p.product_id = l.product_id GROUP BY 1),
inv AS (SELECT user_id, activity_id, max(CASE WHEN coalesce(is_participated, 0) = 1 THEN 1 ELSE 0 END) AS joined
        FROM user_activities GROUP BY 1, 2),
promo AS (SELECT user_id, count(*) AS invited, sum(joined) AS joined FROM inv GROUP BY 1),
wide AS (
  SELECT u.user_id, u.registration_date, r.recency_days, coalesce(r.frequency, 0) AS frequency,
         coalesce(r.monetary, 0) AS monetary, coalesce(m.socks_spend, 0) AS socks_spend,
         coalesce(m.apparel_spend, 0) AS apparel_spend, coalesce(m.categories, 0) AS categories,
         coalesce(p.invited, 0) AS promotions_invited, coalesce(p.joined, 0) AS promotions_joined
  FROM shop_users u LEFT JOIN rfm r USING (user_id) LEFT JOIN mix m USING (user_id)
  LEFT JOIN promo p USING (user_id)),
g AS (SELECT user_id, categories,
             CASE WHEN socks_spend + apparel_spend <> 0
                  THEN CAST(apparel_spend AS DOUBLE) / CAST(socks_spend + apparel_spend AS DOUBLE) ELSE 0.0 END AS apparel_share
      FROM wide),
gs AS (SELECT user_id, categories, apparel_share, categories * (1 + apparel_share) AS g_score FROM g),
pop AS (SELECT w.user_id, w.recency_days, w.frequency, w.monetary, gs.g_score AS g_value
        FROM wide w JOIN gs USING (user_id) WHERE w.frequency >= 1),
sc AS (SELECT user_id, 6 - CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY recency_days) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS r_score, CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY frequency) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS f_score,
              CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY monetary) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS m_score, CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY g_value) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS g_score FROM pop),
seg AS (SELECT user_id, r_score, f_score, m_score, g_score, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'high value'
            WHEN r_score <= 2 AND (m_score >= 4 OR g_score >= 4) THEN 'high-potential dormant'
            WHEN r_score <= 2 THEN 'churn risk' ELSE 'growing' END AS segment FROM sc),
book AS (SELECT * FROM (VALUES ('high value', 'category expansion coupon'), ('growing', 'tiered discount'),
         ('high-potential dormant', 'win-back'), ('churn risk', 'win-back')) b(segment, action))
SELECT user_id, segment, action FROM seg LEFT JOIN book USING (segment)
