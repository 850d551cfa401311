-- needs: alerts
SELECT account_id, report_date, alert_type, severity, alert_message,
    CASE alert_type
        WHEN 'conversion_drop' THEN 'performance'
        WHEN 'budget_exhausted' THEN 'budget'
        WHEN 'keyword_issue' THEN CASE
            WHEN contains(lower(alert_message), 'intent') OR contains(lower(alert_message), 'offer') THEN 'intent_offer'
            WHEN contains(lower(alert_message), 'quality') THEN 'quality_score'
            WHEN contains(lower(alert_message), 'low volume') THEN 'low_volume'
            WHEN contains(lower(alert_message), 'scale') THEN 'scale_opportunity'
            ELSE 'keyword_other' END
        ELSE 'other' END AS category
FROM alerts
