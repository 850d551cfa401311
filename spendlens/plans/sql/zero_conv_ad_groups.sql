-- needs: ad_group_daily
WITH g AS (
    SELECT campaign_name, ad_group_name, sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions
    FROM ad_group_daily
    WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    GROUP BY ALL
)
SELECT campaign_name, ad_group_name, cost_eur, clicks, impressions, clicks / nullif(impressions, 0) AS ctr
FROM g WHERE cost_eur > 0 AND conversions = 0
ORDER BY cost_eur DESC, campaign_name ASC NULLS FIRST, ad_group_name ASC NULLS FIRST
LIMIT 100
