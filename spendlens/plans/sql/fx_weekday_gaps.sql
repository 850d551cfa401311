-- needs: fx_refresh, managed_currencies
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT m.currency, days.d AS missing_date FROM managed_currencies m, days
WHERE isodow(days.d) <= 5
    AND NOT EXISTS (SELECT 1 FROM fx_refresh r WHERE r.currency = m.currency AND r.report_date = days.d)
