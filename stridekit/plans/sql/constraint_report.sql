WITH b AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS c1,
         count(*) FILTER (WHERE user_id IS NULL) AS c2, count(*) FILTER (WHERE action IS NULL) AS c3,
         count(*) FILTER (WHERE product_id IS NULL) AS c4, count(*) FILTER (WHERE create_time IS NULL) AS c5,
         count(*) FILTER (WHERE action IS NOT NULL AND action NOT IN ('view', 'add_to_cart', 'place_order', 'pay')) AS c6,
         count(*) - count(DISTINCT id) AS c7
  FROM user_behavior),
o AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS c1,
         count(*) FILTER (WHERE user_id IS NULL) AS c2, count(*) FILTER (WHERE amount IS NULL) AS c3,
         count(*) FILTER (WHERE order_status IS NULL) AS c4, count(*) FILTER (WHERE create_time IS NULL) AS c5,
         count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('unpaid', 'paid', 'shipped', 'completed', 'cancelled')) AS c6,
         count(*) - count(DISTINCT order_id) AS c7
  FROM shop_orders)
SELECT 'user_behavior' AS table_name, 'not_null_id' AS rule, c1 AS violations, n AS checked_rows FROM b
UNION ALL SELECT 'user_behavior', 'not_null_user_id', c2, n FROM b
UNION ALL SELECT 'user_behavior', 'not_null_action', c3, n FROM b
UNION ALL SELECT 'user_behavior', 'not_null_product_id', c4, n FROM b
UNION ALL SELECT 'user_behavior', 'not_null_create_time', c5, n FROM b
UNION ALL SELECT 'user_behavior', 'action_in_set', c6, n FROM b
UNION ALL SELECT 'user_behavior', 'unique_id', c7, n FROM b
UNION ALL SELECT 'shop_orders', 'not_null_order_id', c1, n FROM o
UNION ALL SELECT 'shop_orders', 'not_null_user_id', c2, n FROM o
UNION ALL SELECT 'shop_orders', 'not_null_amount', c3, n FROM o
UNION ALL SELECT 'shop_orders', 'not_null_order_status', c4, n FROM o
UNION ALL SELECT 'shop_orders', 'not_null_create_time', c5, n FROM o
UNION ALL SELECT 'shop_orders', 'status_in_set', c6, n FROM o
UNION ALL SELECT 'shop_orders', 'unique_order_id', c7, n FROM o
