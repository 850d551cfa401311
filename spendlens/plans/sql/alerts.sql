-- needs: conversion_drop_alerts, budget_exhaustion, keyword_audit
SELECT * FROM conversion_drop_alerts
UNION ALL
SELECT client_id, account_id, account_name, report_date, 'budget_exhausted', 'medium',
    'Campaign ' || coalesce(campaign_name, campaign_id) || ' likely exhausted budget early'
FROM budget_exhaustion WHERE budget_exhausted_flag
UNION ALL
SELECT client_id, account_id, account_name, report_date_end, 'keyword_issue', 'medium',
    'Keyword "' || coalesce(keyword_text, keyword_id) || '" flagged as ' || audit_reason
FROM keyword_audit WHERE audit_reason <> 'ok'
