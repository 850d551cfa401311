-- needs: overview_daily
SELECT min(report_date) AS date_from, max(report_date) AS date_to,
    count(DISTINCT report_date) AS days, count(DISTINCT account_id) AS accounts, min(currency) AS currency,
    sum(cost_original) AS cost_original, sum(cost_eur) AS cost_eur,
    CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    sum(conversions) AS conversions, sum(conversion_value_original) AS conversion_value_original,
    sum(conversion_value_eur) AS conversion_value_eur,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr,
    sum(cost_eur) / nullif(sum(clicks), 0) AS cpc_eur,
    sum(cost_eur) / nullif(sum(conversions), 0) AS cpa_eur,
    sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas,
    sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate
FROM overview_daily
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
