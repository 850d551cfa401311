-- needs: overview_daily
SELECT client_id, account_id, account_name, currency, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
    sum(cost_original) AS cost_original, sum(cost_eur) AS cost_eur,
    CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    sum(conversions) AS conversions, sum(conversion_value_original) AS conversion_value_original,
    sum(conversion_value_eur) AS conversion_value_eur,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr,
    sum(cost_original) / nullif(sum(clicks), 0) AS cpc_original,
    sum(cost_eur) / nullif(sum(clicks), 0) AS cpc_eur,
    sum(cost_original) / nullif(sum(conversions), 0) AS cpa_original,
    sum(cost_eur) / nullif(sum(conversions), 0) AS cpa_eur,
    sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas
FROM overview_daily GROUP BY 1, 2, 3, 4, 5
