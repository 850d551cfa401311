-- needs: overview_daily
SELECT account_id, report_date, concat_ws(' ',
    CASE WHEN client_id IS NULL THEN 'client_id' END, CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN account_name IS NULL THEN 'account_name' END, CASE WHEN currency IS NULL THEN 'currency' END,
    CASE WHEN report_date IS NULL THEN 'report_date' END, CASE WHEN cost_original IS NULL THEN 'cost_original' END,
    CASE WHEN cost_eur IS NULL THEN 'cost_eur' END, CASE WHEN clicks IS NULL THEN 'clicks' END,
    CASE WHEN impressions IS NULL THEN 'impressions' END) AS null_columns
FROM overview_daily
WHERE client_id IS NULL OR account_id IS NULL OR account_name IS NULL OR currency IS NULL OR report_date IS NULL
    OR cost_original IS NULL OR cost_eur IS NULL OR clicks IS NULL OR impressions IS NULL
