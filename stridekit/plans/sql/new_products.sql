SELECT product_id, product_name, launch_date,
       CAST(date_diff('day', launch_date, DATE '2026-01-15') AS INTEGER) AS days_since_launch
FROM products WHERE date_diff('day', launch_date, DATE '2026-01-15') BETWEEN 0 AND 30
