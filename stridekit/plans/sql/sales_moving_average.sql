WITH d AS (SELECT product_id, sale_date, sum(sales_volume) AS u FROM sales_data GROUP BY 1, 2),
s AS (SELECT product_id, min(sale_date) AS lo, max(sale_date) AS hi FROM d GROUP BY 1),
g AS (SELECT s.product_id, CAST(t AS DATE) AS sale_date FROM s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) x(t)),
j AS (SELECT g.product_id, g.sale_date, coalesce(d.u, 0) AS units FROM g LEFT JOIN d USING (product_id, sale_date))
SELECT product_id, sale_date, units,
       sum(units) OVER (PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS ma7
FROM j
