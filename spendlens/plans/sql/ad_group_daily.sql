-- needs: healthy_accounts, account_fx_daily, campaign_latest, ad_group_latest
WITH f AS (
    SELECT transfer_source, CAST(customer_id AS VARCHAR) AS account_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
        CAST(ad_group_id AS VARCHAR) AS ad_group_id, segments_date AS report_date, sum(metrics_cost_micros) / 1e6 AS cost, CAST(sum(metrics_clicks) AS BIGINT) AS clicks,
        CAST(sum(metrics_impressions) AS BIGINT) AS impressions, sum(metrics_conversions) AS conversions,
        sum(metrics_conversions_value) AS value
    FROM keyword_stats GROUP BY ALL
)
SELECT a.client_id, a.account_id, a.account_name, a.currency, f.campaign_id, c.campaign_name,
    f.ad_group_id, g.ad_group_name, f.report_date, f.cost AS cost_original, f.cost * r.eur_exchange_rate AS cost_eur, f.clicks, f.impressions, f.conversions,
    f.value AS conversion_value_original, f.value * r.eur_exchange_rate AS conversion_value_eur,
    f.clicks / nullif(f.impressions, 0) AS ctr,
    f.cost / nullif(f.clicks, 0) AS cpc_original, (f.cost / nullif(f.clicks, 0)) * r.eur_exchange_rate AS cpc_eur,
    f.cost / nullif(f.conversions, 0) AS cpa_original, (f.cost / nullif(f.conversions, 0)) * r.eur_exchange_rate AS cpa_eur,
    f.value / nullif(f.cost, 0) AS roas
FROM f
JOIN healthy_accounts a ON a.account_id = f.account_id
LEFT JOIN account_fx_daily r ON r.account_id = a.account_id AND r.report_date = f.report_date
LEFT JOIN campaign_latest c ON c.transfer_source = f.transfer_source AND c.account_id = f.account_id AND c.campaign_id = f.campaign_id
LEFT JOIN ad_group_latest g ON g.transfer_source = f.transfer_source AND g.account_id = f.account_id
    AND g.campaign_id = f.campaign_id AND g.ad_group_id = f.ad_group_id
