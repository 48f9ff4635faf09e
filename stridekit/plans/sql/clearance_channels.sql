WITH sold AS (SELECT product_id, sum(sales_volume) AS units FROM sales_data GROUP BY 1),
cs AS (SELECT i.product_id, i.initial_stock, i.lead_time_days, coalesce(s.units, 0) AS units_sold,
              CASE WHEN i.initial_stock IS NOT NULL THEN greatest(i.initial_stock - coalesce(s.units, 0), 0) END AS current_stock
       FROM inventory_data i LEFT JOIN sold s USING (product_id)),
ss AS (SELECT *, CASE WHEN lead_time_days IS NOT NULL
                      THEN greatest(15, CAST(floor(units_sold / 350.0 * lead_time_days * 1.5) AS BIGINT)) END AS safety_stock
       FROM cs),
ps AS (SELECT product_id, sum(sales_volume) AS units, sum(sales_amount) AS revenue FROM sales_data GROUP BY 1),
h AS (SELECT p.product_id, coalesce(ps.units, 0) AS units_sold, coalesce(ps.revenue, 0) AS revenue,
             CASE WHEN cs.initial_stock <> 0 THEN CAST(cs.initial_stock - cs.current_stock AS DOUBLE) / cs.initial_stock END AS sell_through,
             CASE WHEN coalesce(ps.revenue, 0) <> 0 AND p.cost IS NOT NULL
                  THEN (CAST(ps.revenue AS DOUBLE) - coalesce(ps.units, 0) * CAST(p.cost AS DOUBLE)) / CAST(ps.revenue AS DOUBLE) END AS gross_margin
      FROM products p LEFT JOIN ps USING (product_id) LEFT JOIN cs USING (product_id)),
md AS (SELECT median(sell_through) AS ms, median(gross_margin) AS mm FROM h),
quad AS (SELECT h.*, CASE WHEN units_sold = 0 THEN 'slow'
                       WHEN coalesce(sell_through > ms, false) AND coalesce(gross_margin > mm, false) THEN 'hit'
                       WHEN coalesce(sell_through > ms, false) THEN 'best-seller'
                       WHEN coalesce(gross_margin > mm, false) THEN 'average' ELSE 'slow' END AS grade
         FROM h, md),
pp AS (SELECT product_id, trim(platform) AS platform, sum(sales_volume) AS units, sum(sales_amount) AS revenue
       FROM sales_data WHERE platform IS NOT NULL GROUP BY 1, 2),
own AS (SELECT product_id, platform FROM pp
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC NULLS LAST, revenue DESC NULLS LAST, platform) = 1),
cp AS (SELECT p.category_id, pp.platform, sum(pp.units) AS units, sum(pp.revenue) AS revenue
       FROM pp JOIN products p USING (product_id) WHERE p.category_id IS NOT NULL GROUP BY 1, 2),
cat AS (SELECT category_id, platform FROM cp
        QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY units DESC NULLS LAST, revenue DESC NULLS LAST, platform) = 1)
SELECT q.product_id, p.category_id, coalesce(o.platform, c.platform) AS best_platform,
       CASE WHEN o.platform IS NOT NULL THEN 'own' WHEN c.platform IS NOT NULL THEN 'category' END AS source
FROM quad q LEFT JOIN products p USING (product_id) LEFT JOIN own o ON o.product_id = q.product_id
LEFT JOIN cat c ON c.category_id = p.category_id
WHERE q.grade = 'slow'
