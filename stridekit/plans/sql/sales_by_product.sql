SELECT product_id, count(*) AS sales_rows, sum(sales_volume) AS units,
       sum(sales_amount) AS revenue
FROM sales_data GROUP BY product_id
