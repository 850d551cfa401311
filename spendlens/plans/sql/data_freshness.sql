-- needs: overview_daily
WITH l AS (SELECT account_id, max(report_date) AS last_data_date FROM overview_daily GROUP BY account_id),
h AS (
    SELECT a.client_id, a.account_id, a.account_name, l.last_data_date,
        CAST(floor(date_diff('second', CAST(l.last_data_date AS TIMESTAMP), TIMESTAMP '2024-07-01 06:00:00') / 3600) AS BIGINT) AS hours_since_last_data
    FROM ad_accounts a LEFT JOIN l ON l.account_id = a.account_id WHERE a.is_active
)
SELECT *, CASE WHEN last_data_date IS NULL THEN 'backfilling' WHEN hours_since_last_data > 72 THEN 'error'
    WHEN hours_since_last_data > 36 THEN 'stale' ELSE 'ok' END AS freshness_status,
    TIMESTAMPTZ '2024-07-01 06:00:00+00' AS checked_at
FROM h
