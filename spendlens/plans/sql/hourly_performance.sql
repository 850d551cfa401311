-- needs: healthy_accounts, account_fx_daily
WITH f AS (
    SELECT CAST(customer_id AS VARCHAR) AS account_id, segments_date AS report_date, segments_hour AS report_hour, sum(metrics_cost_micros) / 1e6 AS cost, CAST(sum(metrics_clicks) AS BIGINT) AS clicks,
        CAST(sum(metrics_impressions) AS BIGINT) AS impressions, sum(metrics_conversions) AS conversions,
        sum(metrics_conversions_value) AS value
    FROM campaign_hourly_stats GROUP BY ALL
)
SELECT a.client_id, a.account_id, a.account_name, a.timezone, a.currency, f.report_date,
    CAST(isodow(f.report_date) AS BIGINT) AS weekday_number, dayname(f.report_date) AS weekday_name,
    CAST(f.report_hour AS BIGINT) AS report_hour, f.cost AS cost_original, f.cost * r.eur_exchange_rate AS cost_eur, f.clicks, f.impressions, f.conversions,
    f.value AS conversion_value_original, f.value * r.eur_exchange_rate AS conversion_value_eur,
    f.clicks / nullif(f.impressions, 0) AS ctr,
    f.cost / nullif(f.clicks, 0) AS cpc_original, (f.cost / nullif(f.clicks, 0)) * r.eur_exchange_rate AS cpc_eur,
    f.cost / nullif(f.conversions, 0) AS cpa_original, (f.cost / nullif(f.conversions, 0)) * r.eur_exchange_rate AS cpa_eur,
    f.value / nullif(f.cost, 0) AS roas
FROM f
JOIN healthy_accounts a ON a.account_id = f.account_id
LEFT JOIN account_fx_daily r ON r.account_id = a.account_id AND r.report_date = f.report_date
