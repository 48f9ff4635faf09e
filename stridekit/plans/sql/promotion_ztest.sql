WITH inv AS (SELECT user_id, max(CASE WHEN coalesce(is_participated, 0) = 1 THEN 1 ELSE 0 END) AS joined
        FROM user_activities WHERE activity_id = 8 GROUP BY 1),
a AS (SELECT count(*) FILTER (WHERE user_id % 2 = 0) AS n_a,
             coalesce(sum(joined) FILTER (WHERE user_id % 2 = 0), 0) AS success_a,
             count(*) FILTER (WHERE user_id % 2 <> 0) AS n_b,
             coalesce(sum(joined) FILTER (WHERE user_id % 2 <> 0), 0) AS success_b FROM inv),
r AS (SELECT n_a, n_b, success_a / nullif(n_a, 0) AS rate_a, success_b / nullif(n_b, 0) AS rate_b,
             (success_a + success_b) / (n_a + n_b) AS p FROM a),
z AS (SELECT n_a, n_b, rate_a, rate_b,
             CASE WHEN n_a > 0 AND n_b > 0 AND p * (1 - p) * (1.0 / n_a + 1.0 / n_b) > 0
                  THEN (rate_b - rate_a) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b)) END AS z FROM r)
SELECT n_a, n_b, rate_a, rate_b, z, ((1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * exp(-abs(abs(z) / sqrt(2)) * abs(abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * 0.17087277))))))))))) AS p_value,
       ((1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * exp(-abs(abs(z) / sqrt(2)) * abs(abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * abs(abs(z) / sqrt(2)))) * 0.17087277))))))))))) < 0.05 AS significant FROM z
