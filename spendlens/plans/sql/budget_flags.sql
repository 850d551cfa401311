-- needs: budget_exhaustion
SELECT account_id, campaign_id, campaign_name, report_date, total_cost_eur, first_active_hour, last_active_hour,
    budget_exhausted_flag
FROM budget_exhaustion
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
ORDER BY budget_exhausted_flag DESC, report_date DESC, total_cost_eur DESC NULLS LAST, account_id, campaign_id
LIMIT 250
