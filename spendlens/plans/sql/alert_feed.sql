-- needs: alerts
SELECT * FROM alerts
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
ORDER BY report_date DESC, CASE severity WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END, alert_type, account_id, alert_message
LIMIT 250
