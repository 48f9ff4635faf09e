WITH g AS (SELECT trim(platform) AS platform, product_id, sum(sales_volume) AS units, sum(sales_amount) AS revenue
           FROM sales_data WHERE platform IS NOT NULL GROUP BY 1, 2),
r AS (SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY units DESC NULLS LAST, revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
             product_id, units, revenue FROM g)
SELECT * FROM r WHERE rank <= 10
