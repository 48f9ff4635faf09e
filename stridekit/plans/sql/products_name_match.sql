SELECT product_id, product_name, category_id FROM products
WHERE contains(lower(product_name), 'sock')
