-- needs: account_fx_daily, known_currencies
WITH d AS (
    SELECT DISTINCT CAST(customer_id AS VARCHAR) AS account_id, segments_date AS report_date FROM campaign_hourly_stats
), a AS (
    SELECT d.account_id, d.report_date, trim(x.currency) AS currency FROM d JOIN ad_accounts x ON x.account_id = d.account_id
    WHERE x.is_active
)
SELECT a.account_id, a.report_date, a.currency FROM a
LEFT JOIN known_currencies k ON k.currency = a.currency
WHERE NOT EXISTS (SELECT 1 FROM account_fx_daily r WHERE r.account_id = a.account_id AND r.report_date = a.report_date)
    AND (k.first_rate_date IS NULL OR a.report_date >= k.first_rate_date)
