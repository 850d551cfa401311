-- needs: hourly_performance
SELECT CASE WHEN report_hour BETWEEN 8 AND 19 THEN 'Business hours' ELSE 'Off hours' END AS segment,
    sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions,
    sum(conversion_value_eur) AS conversion_value_eur,
    sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate, sum(conversion_value_eur) / nullif(sum(cost_eur), 0) AS roas
FROM hourly_performance
WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY 1
