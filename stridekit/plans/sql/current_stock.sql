WITH sold AS (SELECT product_id, sum(sales_volume) AS units FROM sales_data GROUP BY 1),
cs AS (SELECT i.product_id, i.initial_stock, i.lead_time_days, coalesce(s.units, 0) AS units_sold,
              CASE WHEN i.initial_stock IS NOT NULL THEN greatest(i.initial_stock - coalesce(s.units, 0), 0) END AS current_stock
       FROM inventory_data i LEFT JOIN sold s USING (product_id)),
ss AS (SELECT *, CASE WHEN lead_time_days IS NOT NULL
                      THEN greatest(15, CAST(floor(units_sold / 350.0 * lead_time_days * 1.5) AS BIGINT)) END AS safety_stock
       FROM cs)
SELECT product_id, initial_stock, units_sold, current_stock FROM cs
