WITH ev AS (
  SELECT DISTINCT id, user_id, product_id, lower(trim(action)) AS action, create_time
  FROM user_behavior
  WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay'))
SELECT user_id, product_id, count(*) AS carts, max(create_time) AS last_cart_time
FROM ev c WHERE action = 'add_to_cart'
  AND NOT EXISTS (SELECT 1 FROM ev p WHERE p.action = 'pay' AND p.user_id = c.user_id
                  AND p.product_id = c.product_id)
GROUP BY 1, 2
