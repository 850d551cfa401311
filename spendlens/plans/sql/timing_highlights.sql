-- needs: hourly_performance, budget_exhaustion
WITH h AS (
    SELECT account_id, report_hour AS k, sum(conversion_value_eur) AS v, sum(cost_eur) AS c
    FROM hourly_performance WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY ALL
), w AS (
    SELECT account_id, weekday_number AS k, sum(conversion_value_eur) AS v, sum(cost_eur) AS c
    FROM hourly_performance WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY ALL
), bh AS (
    SELECT account_id, k, v, row_number() OVER (PARTITION BY account_id
        ORDER BY coalesce(v, 0) DESC, coalesce(v / nullif(c, 0), 0) DESC, k) AS rn FROM h
), bw AS (
    SELECT account_id, k, v, row_number() OVER (PARTITION BY account_id
        ORDER BY coalesce(v, 0) DESC, coalesce(v / nullif(c, 0), 0) DESC, k) AS rn FROM w
), ex AS (
    SELECT account_id, count(*) FILTER (WHERE budget_exhausted_flag) AS n
    FROM budget_exhaustion WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY ALL
)
SELECT bh.account_id, CAST(bh.k AS BIGINT) AS best_hour, bh.v AS best_hour_value_eur,
    CAST(bw.k AS BIGINT) AS best_weekday, bw.v AS best_weekday_value_eur, CAST(coalesce(ex.n, 0) AS BIGINT) AS exhausted_days
FROM bh JOIN bw ON bw.account_id = bh.account_id AND bw.rn = 1
LEFT JOIN ex ON ex.account_id = bh.account_id
WHERE bh.rn = 1
