-- needs: campaign_daily
WITH g AS (
    SELECT campaign_name, sum(cost_eur) AS cost_eur, sum(conversion_value_eur) AS conversion_value_eur,
        sum(conversions) AS conversions
    FROM campaign_daily WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    GROUP BY campaign_name
), t AS (SELECT sum(cost_eur) AS tc, sum(conversion_value_eur) AS tv FROM g)
SELECT campaign_name, cost_eur, conversion_value_eur, conversions,
    conversion_value_eur / nullif(cost_eur, 0) AS roas, cost_eur / nullif(tc, 0) AS cost_share,
    conversion_value_eur / nullif(tv, 0) AS value_share
FROM g, t
