WITH cells AS (SELECT p.category_id, trim(s.platform) AS platform, s.sale_date, s.sales_volume, s.sales_amount
          FROM sales_data s LEFT JOIN products p USING (product_id)),
g AS (SELECT 'platform' AS dimension, platform AS member, sum(sales_amount) AS revenue, sum(sales_volume) AS units FROM cells GROUP BY platform
      UNION ALL SELECT 'category', CAST(category_id AS VARCHAR), sum(sales_amount), sum(sales_volume) FROM cells GROUP BY category_id
      UNION ALL SELECT 'total', NULL, sum(sales_amount), sum(sales_volume) FROM cells)
SELECT dimension, member, revenue, units,
       CAST(revenue AS DOUBLE) / nullif(CAST((SELECT revenue FROM g WHERE dimension = 'total') AS DOUBLE), 0) AS share FROM g
