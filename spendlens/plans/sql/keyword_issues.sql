-- needs: keyword_audit
SELECT account_id, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword_id, keyword_text, match_type,
    quality_score, cost_eur, clicks, conversions, conversion_value_eur, report_date_start, report_date_end, audit_reason
FROM keyword_audit
WHERE report_date_start <= DATE '2024-06-30' AND report_date_end >= DATE '2024-06-01'
ORDER BY CASE audit_reason WHEN 'low_qs' THEN 0 WHEN 'intent_or_offer' THEN 1 WHEN 'scale_but_fix_qs' THEN 2
    WHEN 'low_volume' THEN 3 ELSE 4 END, cost_eur DESC NULLS LAST, account_id, campaign_id, ad_group_id, keyword_id
LIMIT 250
