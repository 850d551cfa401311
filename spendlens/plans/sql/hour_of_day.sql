-- needs: hourly_performance
SELECT report_hour, sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions,
    sum(conversion_value_eur) AS conversion_value_eur,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr, sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate,
    sum(cost_eur) / nullif(sum(conversions), 0) AS cpa, sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas
FROM hourly_performance
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY report_hour
