WITH l AS (
    SELECT CAST(customer_id AS VARCHAR) AS account_id, max(segments_date) AS last_raw_date FROM campaign_hourly_stats GROUP BY 1
), r AS (
    SELECT a.account_id, a.timezone,
        CAST(timezone(a.timezone, TIMESTAMPTZ '2024-07-01 06:00:00+00') AS DATE) - 1 AS expected_date, l.last_raw_date
    FROM ad_accounts a LEFT JOIN l ON l.account_id = a.account_id WHERE a.is_active
), s AS (
    SELECT *, CASE WHEN last_raw_date IS NOT NULL THEN greatest(0, date_diff('day', last_raw_date, expected_date)) END AS lag_days
    FROM r
), t AS (SELECT *, CASE WHEN lag_days <= 0 THEN 'healthy' ELSE 'error' END AS status FROM s)
SELECT account_id, timezone, expected_date, last_raw_date, CAST(lag_days AS BIGINT) AS lag_days, status,
    count(*) FILTER (WHERE status = 'healthy') OVER () AS ready_count,
    count(*) FILTER (WHERE status = 'error') OVER () AS failing_count
FROM t
