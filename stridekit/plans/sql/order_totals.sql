SELECT order_id, count(*) AS lines, count(price) AS priced_lines,
       sum(coalesce(quantity, 1)) AS units, sum(price * coalesce(quantity, 1)) AS amount
FROM order_lines GROUP BY order_id
