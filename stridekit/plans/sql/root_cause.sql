WITH cells AS (SELECT p.category_id, trim(s.platform) AS platform, s.sale_date, s.sales_volume, s.sales_amount
          FROM sales_data s LEFT JOIN products p USING (product_id)),
c AS (SELECT category_id, platform,
             coalesce(sum(sales_amount) FILTER (WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'), 0) AS r0,
             coalesce(sum(sales_amount) FILTER (WHERE sale_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'), 0) AS r1,
             coalesce(sum(sales_volume) FILTER (WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'), 0) AS u0,
             coalesce(sum(sales_volume) FILTER (WHERE sale_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'), 0) AS u1
      FROM cells WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31' GROUP BY 1, 2),
e AS (SELECT *, r1 - r0 AS change,
             CASE WHEN u0 <> 0 THEN (u1 - u0) * CAST(r0 AS DOUBLE) / u0 ELSE CAST(r1 - r0 AS DOUBLE) END AS volume_effect FROM c)
SELECT category_id, platform, r0 AS revenue_before, r1 AS revenue_after, change,
       CAST(change AS DOUBLE) / nullif(CAST(sum(change) OVER () AS DOUBLE), 0) AS share_of_change,
       volume_effect, CAST(change AS DOUBLE) - volume_effect AS price_effect,
       CAST(rank() OVER (ORDER BY abs(change) DESC) AS INTEGER) AS change_rank,
       CASE WHEN change >= 0 THEN 'keep' WHEN abs(volume_effect) >= abs(CAST(change AS DOUBLE) - volume_effect) THEN 'boost traffic'
            ELSE 'review pricing' END AS advice
FROM e
