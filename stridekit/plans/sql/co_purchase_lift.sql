WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS total FROM b),
p AS (SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS orders
      FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders, p.orders / t.total AS support,
       p.orders / na.n AS confidence, (p.orders * t.total) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b, t
