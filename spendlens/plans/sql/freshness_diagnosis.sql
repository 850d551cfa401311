-- needs: overview_daily
WITH rl AS (
    SELECT CAST(customer_id AS VARCHAR) AS account_id, max(segments_date) AS raw_last_date FROM campaign_hourly_stats GROUP BY 1
), ml AS (SELECT account_id, max(report_date) AS mart_last_date FROM overview_daily GROUP BY 1),
x AS (
    SELECT a.account_id, rl.raw_last_date, ml.mart_last_date,
        date_diff('day', rl.raw_last_date, DATE '2024-07-01') AS raw_lag_days,
        date_diff('day', ml.mart_last_date, DATE '2024-07-01') AS mart_lag_days
    FROM ad_accounts a LEFT JOIN rl ON rl.account_id = a.account_id LEFT JOIN ml ON ml.account_id = a.account_id
    WHERE a.is_active
)
SELECT *, CASE WHEN raw_last_date IS NULL THEN 'NO_RAW_DATA' WHEN mart_last_date IS NULL THEN 'RAW_OK_MART_MISSING'
    WHEN raw_last_date > mart_last_date THEN 'RAW_AHEAD_OF_MART' WHEN raw_lag_days > 3 THEN 'RAW_STALE' ELSE 'OK' END AS diagnosis
FROM x
