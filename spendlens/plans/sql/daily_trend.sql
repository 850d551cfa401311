-- needs: campaign_daily
SELECT report_date, sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions,
    sum(conversion_value_eur) AS conversion_value_eur,
    sum(cost_eur) / nullif(sum(clicks), 0) AS cpc,
    sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas,
    sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate
FROM campaign_daily
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY report_date
