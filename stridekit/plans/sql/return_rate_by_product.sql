SELECT product_id, trim(platform) AS platform,
       coalesce(sum(sales_volume) FILTER (sales_volume > 0), 0) AS units_sold,
       coalesce(-sum(sales_volume) FILTER (sales_volume < 0), 0) AS units_returned,
       CAST(coalesce(-sum(sales_volume) FILTER (sales_volume < 0), 0) AS DOUBLE)
         / nullif(sum(sales_volume) FILTER (sales_volume > 0), 0) AS return_rate
FROM sales_data WHERE sales_volume IS NOT NULL GROUP BY 1, 2
