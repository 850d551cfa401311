-- needs: overview_daily
WITH d AS (
    SELECT client_id, account_id, account_name, report_date, sum(conversions) AS conversions
    FROM overview_daily GROUP BY ALL
), p AS (
    SELECT *, lag(conversions) OVER (PARTITION BY account_id ORDER BY report_date) AS prev FROM d
)
SELECT client_id, account_id, account_name, report_date, 'conversion_drop' AS alert_type, 'high' AS severity,
    'Conversions dropped from ' || printf('%.2f', prev) || ' to ' || printf('%.2f', conversions) AS alert_message
FROM p WHERE prev > 0 AND conversions <= prev * 0.75
