WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed'))
SELECT l.order_item_id, l.order_id, c.user_id, c.order_status, c.create_time, u.registration_date,
       l.product_id, p.product_name, p.category_id, l.quantity, l.price
FROM order_lines l JOIN cur c ON c.order_id = l.order_id
LEFT JOIN shop_users u ON u.user_id = c.user_id
LEFT JOIN products p ON p.product_id = l.product_id
