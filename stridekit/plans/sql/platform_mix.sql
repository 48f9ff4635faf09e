WITH r AS (SELECT trim(s.platform) AS platform, s.sales_volume, s.sales_amount, p.price
           FROM sales_data s LEFT JOIN products p USING (product_id) WHERE s.platform IS NOT NULL),
g AS (SELECT platform, sum(sales_volume) AS units,
             sum(sales_amount) FILTER (WHERE sales_volume IS NOT NULL AND sales_amount IS NOT NULL AND price IS NOT NULL) AS num,
             sum(sales_volume * price) FILTER (WHERE sales_volume IS NOT NULL AND sales_amount IS NOT NULL AND price IS NOT NULL) AS den
      FROM r GROUP BY 1)
SELECT platform, units, units / sum(units) OVER () AS unit_share,
       CAST(num AS DOUBLE) / nullif(CAST(den AS DOUBLE), 0) AS price_ratio FROM g
