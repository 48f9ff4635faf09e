WITH sold AS (SELECT product_id, sum(sales_volume) AS units FROM sales_data GROUP BY 1),
cs AS (SELECT i.product_id, i.initial_stock, i.lead_time_days, coalesce(s.units, 0) AS units_sold,
              CASE WHEN i.initial_stock IS NOT NULL THEN greatest(i.initial_stock - coalesce(s.units, 0), 0) END AS current_stock
       FROM inventory_data i LEFT JOIN sold s USING (product_id)),
ss AS (SELECT *, CASE WHEN lead_time_days IS NOT NULL
                      THEN greatest(15, CAST(floor(units_sold / 350.0 * lead_time_days * 1.5) AS BIGINT)) END AS safety_stock
       FROM cs), win AS (SELECT CAST(d AS DATE) AS day, CAST(date_diff('day', DATE '2025-12-16', CAST(d AS DATE)) AS INTEGER) AS x
        FROM generate_series(TIMESTAMP '2025-12-16', TIMESTAMP '2026-01-14', INTERVAL 1 DAY) g(d)),
pd AS (SELECT p.product_id, w.day, w.x FROM products p JOIN win w ON p.launch_date IS NULL OR w.day >= p.launch_date),
dy AS (SELECT product_id, sale_date, sum(sales_volume) AS u FROM sales_data
       WHERE sale_date BETWEEN DATE '2025-12-16' AND DATE '2026-01-14' GROUP BY 1, 2),
pts AS (SELECT pd.product_id, pd.x, CAST(coalesce(dy.u, 0) AS DOUBLE) AS y
        FROM pd LEFT JOIN dy ON dy.product_id = pd.product_id AND dy.sale_date = pd.day),
tr AS (SELECT product_id, CAST(count(*) AS INTEGER) AS days, avg(y) AS mean_units,
              CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
              CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
              CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2,
              max(x) AS last_x
       FROM pts GROUP BY 1),
trend AS (SELECT product_id, days, mean_units, slope, intercept,
                 CASE WHEN days >= 2 THEN greatest(0.0, intercept + slope * (last_x + 1)) END AS forecast_daily
          FROM tr),
j AS (SELECT ss.product_id, ss.current_stock, t.forecast_daily, ss.lead_time_days, ss.safety_stock,
             t.forecast_daily * ss.lead_time_days + ss.safety_stock AS reorder_point
      FROM trend t JOIN ss USING (product_id)
      WHERE t.forecast_daily IS NOT NULL AND ss.lead_time_days IS NOT NULL AND ss.current_stock IS NOT NULL)
SELECT *, CAST(ceil(reorder_point - current_stock) AS BIGINT) AS order_qty FROM j WHERE current_stock <= reorder_point
