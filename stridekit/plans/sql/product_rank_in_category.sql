WITH r AS (SELECT product_id, sum(sales_amount) AS revenue FROM sales_data GROUP BY 1),
p AS (SELECT p.product_id, p.category_id, coalesce(r.revenue, 0) AS revenue
      FROM products p LEFT JOIN r USING (product_id) WHERE p.category_id IS NOT NULL)
SELECT product_id, category_id, revenue,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM p
