WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
ev AS (SELECT DISTINCT id, user_id, lower(trim(action)) AS action FROM user_behavior
       WHERE lower(trim(action)) IN ('view', 'add_to_cart', 'place_order', 'pay')),
u AS (SELECT count(*) AS n, count(*) FILTER (WHERE n >= 2) AS r FROM (SELECT user_id, count(*) AS n FROM paid GROUP BY 1)),
sold AS (SELECT product_id, sum(sales_volume) AS units FROM sales_data GROUP BY 1),
cs AS (SELECT i.initial_stock, greatest(i.initial_stock - coalesce(s.units, 0), 0) AS current_stock
       FROM inventory_data i LEFT JOIN sold s USING (product_id) WHERE i.initial_stock IS NOT NULL)
SELECT 'gmv' AS kpi, CAST((SELECT sum(amount) FROM paid) AS DOUBLE) AS value
UNION ALL SELECT 'paid_orders', CAST((SELECT count(*) FROM paid) AS DOUBLE)
UNION ALL SELECT 'pay_rate', (SELECT count(DISTINCT user_id) FILTER (WHERE action = 'pay') / nullif(count(DISTINCT user_id), 0) FROM ev)
UNION ALL SELECT 'repurchase_rate', (SELECT r / nullif(n, 0) FROM u)
UNION ALL SELECT 'roi', (SELECT CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) FROM ad_campaigns)
UNION ALL SELECT 'sell_through', (SELECT CAST(sum(initial_stock - current_stock) AS DOUBLE) / nullif(sum(initial_stock), 0) FROM cs)
