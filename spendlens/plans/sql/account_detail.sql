-- needs: overview_daily, alerts
WITH d AS (
    SELECT account_id, client_id, account_name, report_date, cost_eur, clicks, impressions, conversions,
           conversion_value_eur, ctr, cpc_eur, cpa_eur, roas,
           row_number() OVER (PARTITION BY account_id ORDER BY report_date DESC, cost_eur DESC NULLS LAST,
               clicks DESC NULLS LAST, impressions DESC NULLS LAST, conversions DESC NULLS LAST,
               conversion_value_eur DESC NULLS LAST) AS position
    FROM overview_daily
),
r AS (SELECT * FROM alerts WHERE report_date >= DATE '2024-06-24'),
c AS (
    SELECT account_id, count(*) FILTER (WHERE severity = 'high') AS alerts_matching,
           count(*) FILTER (WHERE severity <> 'high') AS hidden
    FROM r GROUP BY account_id
),
p AS (
    SELECT account_id, client_id, account_name, report_date, alert_type, severity, alert_message,
           row_number() OVER (PARTITION BY account_id ORDER BY report_date DESC, severity, alert_type, alert_message) AS position
    FROM r WHERE severity = 'high'
),
u AS (
    SELECT account_id, client_id, account_name, 'daily' AS row_kind, position, report_date, cost_eur, clicks,
           impressions, conversions, conversion_value_eur, ctr, cpc_eur, cpa_eur, roas,
           NULL::VARCHAR AS alert_type, NULL::VARCHAR AS severity, NULL::VARCHAR AS alert_message
    FROM d WHERE position <= 7
    UNION ALL
    SELECT account_id, client_id, account_name, 'alert', position, report_date, NULL::DOUBLE, NULL::BIGINT,
           NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
           alert_type, severity, alert_message
    FROM p WHERE position <= 20
)
SELECT u.*, 0 AS page, coalesce(c.alerts_matching, 0) AS alerts_matching,
       greatest(coalesce(c.alerts_matching, 0) - 20, 0) AS alerts_after_page,
       coalesce(c.hidden, 0) AS alerts_hidden_by_severity
FROM u LEFT JOIN c USING (account_id)
