WITH n AS (
  SELECT product_id, CASE category_id WHEN 1 THEN 'socks' WHEN 2 THEN 't-shirts'
         WHEN 3 THEN 'trousers' WHEN 4 THEN 'jackets' ELSE 'other' END AS category_name
  FROM products)
SELECT product_id, category_name, printf('%s-%03d', category_name, product_id) AS product_code
FROM n
