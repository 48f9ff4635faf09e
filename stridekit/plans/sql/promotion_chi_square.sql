WITH inv AS (SELECT user_id, max(CASE WHEN coalesce(is_participated, 0) = 1 THEN 1 ELSE 0 END) AS joined
        FROM user_activities WHERE activity_id = 8 GROUP BY 1),
a AS (SELECT count(*) FILTER (WHERE user_id % 2 = 0) AS n_a,
             coalesce(sum(joined) FILTER (WHERE user_id % 2 = 0), 0) AS success_a,
             count(*) FILTER (WHERE user_id % 2 <> 0) AS n_b,
             coalesce(sum(joined) FILTER (WHERE user_id % 2 <> 0), 0) AS success_b FROM inv),
e AS (SELECT *, n_a + n_b AS n, success_a + success_b AS s FROM a),
x AS (SELECT *, n_a * s / n AS e1, n_a * (n - s) / n AS e2, n_b * s / n AS e3, n_b * (n - s) / n AS e4 FROM e),
c AS (SELECT n_a, success_a, n_b, success_b,
             CASE WHEN n > 0 AND e1 <> 0 AND e2 <> 0 AND e3 <> 0 AND e4 <> 0 THEN
               (success_a - e1) ^ 2 / e1 + ((n_a - success_a) - e2) ^ 2 / e2
               + (success_b - e3) ^ 2 / e3 + ((n_b - success_b) - e4) ^ 2 / e4 END AS chi2
      FROM x)
SELECT n_a, success_a, n_b, success_b, chi2, 1 AS dof, ((1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * exp(-abs(sqrt(chi2 / 2)) * abs(sqrt(chi2 / 2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * abs(sqrt(chi2 / 2)))) * 0.17087277))))))))))) AS p_value FROM c
