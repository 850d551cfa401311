-- needs: skipped_accounts
WITH r AS (
    SELECT TIMESTAMPTZ '2024-07-01 06:00:00+00' AS run_ts, account_id, client_id, account_name, last_raw_date, days_lag
    FROM skipped_accounts
)
SELECT * FROM r
UNION ALL
SELECT TIMESTAMPTZ '2024-07-01 06:00:00+00', '__none__', NULL, NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM r)
