SELECT a.client_id, a.account_id, a.account_name, l.last_raw_date,
    date_diff('day', l.last_raw_date, DATE '2024-07-01') AS days_lag,
    CASE WHEN l.last_raw_date IS NULL OR date_diff('day', l.last_raw_date, DATE '2024-07-01') > 3
         THEN 'stale' ELSE 'healthy' END AS freshness_status
FROM ad_accounts a
LEFT JOIN (
    SELECT CAST(customer_id AS VARCHAR) AS account_id, max(segments_date) AS last_raw_date
    FROM campaign_hourly_stats GROUP BY 1
) l USING (account_id)
WHERE a.is_active
