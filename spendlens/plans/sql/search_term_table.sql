-- needs: search_terms_daily
SELECT account_id, campaign_name, ad_group_name, search_term, search_term_status, search_term_match_type,
    sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    sum(conversions) AS conversions, sum(conversion_value_eur) AS conversion_value_eur,
    sum(cost_eur) / nullif(sum(conversions), 0) AS cpa, sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas
FROM search_terms_daily
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY ALL
ORDER BY cost_eur DESC NULLS LAST, conversions ASC NULLS FIRST, account_id ASC NULLS FIRST, campaign_name ASC NULLS FIRST,
    ad_group_name ASC NULLS FIRST, search_term ASC NULLS FIRST, search_term_status ASC NULLS FIRST,
    search_term_match_type ASC NULLS FIRST
LIMIT 250
