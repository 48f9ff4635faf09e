SELECT p.product_id, coalesce(s.units, 0) AS units_sold
FROM products p LEFT JOIN (SELECT product_id, sum(sales_volume) AS units FROM sales_data GROUP BY 1) s
USING (product_id)
