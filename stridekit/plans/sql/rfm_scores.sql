WITH cur AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC) = 1),
paid AS (SELECT * FROM cur WHERE order_status IN ('paid', 'shipped', 'completed')),
base AS (
  SELECT user_id, date_diff('day', max(CAST(create_time AS DATE)), DATE '2026-01-15') AS recency_days,
         count(*) AS frequency, sum(amount) AS monetary
  FROM paid WHERE create_time < TIMESTAMP '2026-01-15 00:00:00' GROUP BY user_id),
scored AS (
  SELECT user_id, recency_days, frequency, monetary,
    6 - CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY recency_days) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS r_score,
    CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY frequency) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS f_score,
    CASE WHEN count(*) OVER () = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rank() OVER (ORDER BY monetary) - 1) / (count(*) OVER () - 1)) AS INTEGER)) END AS m_score
  FROM base)
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scored
