WITH p AS (SELECT product_id, curve_type, launch_date FROM products
           WHERE curve_type IS NOT NULL AND launch_date IS NOT NULL AND launch_date >= DATE '2024-01-16'),
g AS (SELECT p.product_id, p.curve_type, CAST(a AS INTEGER) AS age_days, p.launch_date + CAST(a AS INTEGER) AS day
      FROM p, range(0, 91) r(a) WHERE p.launch_date + CAST(a AS INTEGER) <= DATE '2026-01-14'),
d AS (SELECT product_id, sale_date, sum(sales_volume) AS u FROM sales_data GROUP BY 1, 2)
SELECT g.curve_type, g.age_days, count(*) AS products, avg(coalesce(d.u, 0)) AS avg_units
FROM g LEFT JOIN d ON d.product_id = g.product_id AND d.sale_date = g.day GROUP BY 1, 2
