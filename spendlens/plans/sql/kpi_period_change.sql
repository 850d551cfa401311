-- needs: overview_daily
WITH s AS (
    SELECT
        sum(CASE WHEN report_date >= DATE '2024-06-01' THEN cost_eur END) AS c1,
        sum(CASE WHEN report_date < DATE '2024-06-01' THEN cost_eur END) AS c0,
        sum(CASE WHEN report_date >= DATE '2024-06-01' THEN clicks END) AS k1,
        sum(CASE WHEN report_date < DATE '2024-06-01' THEN clicks END) AS k0,
        sum(CASE WHEN report_date >= DATE '2024-06-01' THEN impressions END) AS i1,
        sum(CASE WHEN report_date < DATE '2024-06-01' THEN impressions END) AS i0,
        sum(CASE WHEN report_date >= DATE '2024-06-01' THEN conversions END) AS n1,
        sum(CASE WHEN report_date < DATE '2024-06-01' THEN conversions END) AS n0,
        sum(CASE WHEN report_date >= DATE '2024-06-01' THEN conversion_value_eur END) AS v1,
        sum(CASE WHEN report_date < DATE '2024-06-01' THEN conversion_value_eur END) AS v0
    FROM overview_daily
    WHERE report_date BETWEEN DATE '2024-05-02' AND DATE '2024-06-30'
), m AS (
    SELECT 'cost_eur' AS metric, c1 AS cur, c0 AS prev FROM s
    UNION ALL SELECT 'clicks', k1, k0 FROM s
    UNION ALL SELECT 'impressions', i1, i0 FROM s
    UNION ALL SELECT 'conversions', n1, n0 FROM s
    UNION ALL SELECT 'conversion_value_eur', v1, v0 FROM s
    UNION ALL SELECT 'ctr', k1 / nullif(i1, 0), k0 / nullif(i0, 0) FROM s
    UNION ALL SELECT 'cpc_eur', c1 / nullif(k1, 0), c0 / nullif(k0, 0) FROM s
    UNION ALL SELECT 'cpa_eur', c1 / nullif(n1, 0), c0 / nullif(n0, 0) FROM s
    UNION ALL SELECT 'roas', v1 / nullif(c1, 0), v0 / nullif(c0, 0) FROM s
    UNION ALL SELECT 'conversion_rate', n1 / nullif(k1, 0), n0 / nullif(k0, 0) FROM s
), z AS (
    SELECT metric, coalesce(CAST(cur AS DOUBLE), 0) AS current_value, coalesce(CAST(prev AS DOUBLE), 0) AS previous_value FROM m
)
SELECT metric, current_value, previous_value,
    CASE WHEN previous_value <> 0 THEN (current_value - previous_value) / previous_value END AS change
FROM z
