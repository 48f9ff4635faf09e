WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
s AS (SELECT order_id, user_id,
             (row_number() OVER (PARTITION BY user_id ORDER BY create_time, order_id) - 1)
               / greatest(count(*) OVER (PARTITION BY user_id) - 1, 1) AS pos,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM paid),
f AS (SELECT l.order_id, bool_or(p.category_id IS NOT NULL) AS has_cat, bool_or(p.category_id > 1) AS apparel
      FROM order_lines l JOIN products p USING (product_id) GROUP BY 1),
u AS (SELECT s.user_id, max(s.n) AS paid_orders, bool_or(coalesce(f.has_cat, false)) AS anycat,
             min(CASE WHEN f.apparel THEN s.pos END) AS first_apparel_pos
      FROM s LEFT JOIN f USING (order_id) GROUP BY 1)
SELECT user_id, paid_orders, first_apparel_pos,
       CASE WHEN first_apparel_pos IS NULL THEN 'socks_only'
            WHEN first_apparel_pos < 0.8 THEN 'early_expander' ELSE 'late_expander' END AS expansion_type
FROM u WHERE anycat
