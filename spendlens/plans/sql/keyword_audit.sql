-- needs: keyword_day, keyword_latest, fx_latest
WITH life AS (
    SELECT transfer_source, client_id, account_id, account_name, currency, campaign_id, campaign_name,
        ad_group_id, ad_group_name, keyword_id,
        min(report_date) AS report_date_start, max(report_date) AS report_date_end,
        sum(cost_original) AS cost_original, sum(cost_eur) AS cost_eur,
        CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
        sum(conversions) AS conversions, sum(conversion_value_original) AS conversion_value_original,
        sum(conversion_value_eur) AS conversion_value_eur
    FROM keyword_day GROUP BY ALL
), j AS (
    SELECT l.*, k.keyword_text, k.match_type, k.keyword_status, k.quality_score, k.first_page_cpc, k.top_of_page_cpc,
        x.eur_exchange_rate AS latest_rate,
        coalesce(l.cost_eur >= 3 AND l.conversions = 0, false) AS waste,
        coalesce(k.quality_score, 10) < 5 AS poor
    FROM life l
    LEFT JOIN keyword_latest k ON k.transfer_source = l.transfer_source AND k.account_id = l.account_id
        AND k.campaign_id = l.campaign_id AND k.ad_group_id = l.ad_group_id AND k.keyword_id = l.keyword_id
    LEFT JOIN fx_latest x ON x.currency = trim(l.currency)
)
SELECT client_id, account_id, account_name, currency, campaign_id, campaign_name, ad_group_id, ad_group_name,
    keyword_id, report_date_start, report_date_end, keyword_text, match_type, keyword_status, quality_score,
    first_page_cpc AS first_page_cpc_original, first_page_cpc * latest_rate AS first_page_cpc_eur,
    top_of_page_cpc AS top_of_page_cpc_original, top_of_page_cpc * latest_rate AS top_of_page_cpc_eur,
    cost_original, cost_eur, clicks, impressions, conversions, conversion_value_original, conversion_value_eur,
    cost_original / nullif(conversions, 0) AS cpa_original, cost_eur / nullif(conversions, 0) AS cpa_eur,
    CASE WHEN waste AND poor THEN 'low_qs'
         WHEN waste AND clicks >= 20 THEN 'intent_or_offer'
         WHEN waste THEN 'low_volume'
         WHEN conversions > 0 AND poor THEN 'scale_but_fix_qs'
         ELSE 'ok' END AS audit_reason
FROM j
