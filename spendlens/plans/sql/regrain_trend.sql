-- needs: daily_trend
WITH g AS (
    SELECT date_trunc('week', report_date)::DATE AS bucket_start, min(report_date) AS first_date, max(report_date) AS last_date,
        coalesce(sum(cost_eur), 0) AS cost_eur, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
        CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, coalesce(sum(conversions), 0) AS conversions,
        coalesce(sum(conversion_value_eur), 0) AS conversion_value_eur
    FROM daily_trend GROUP BY 1
)
SELECT bucket_start, first_date, last_date, CAST(isoyear(bucket_start) AS BIGINT) AS iso_year,
    CAST(week(bucket_start) AS BIGINT) AS iso_week, cost_eur, clicks, impressions, conversions, conversion_value_eur,
    coalesce(cost_eur / nullif(clicks, 0), 0) AS cpc, coalesce(conversion_value_eur / nullif(cost_eur, 0), 0) AS roas,
    coalesce(conversions / nullif(clicks, 0), 0) AS conversion_rate
FROM g
