-- needs: campaign_daily
WITH d AS (
    SELECT * FROM campaign_daily WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
), newest AS (
    SELECT account_id, campaign_id,
        coalesce(campaign_name, 'Unknown') AS campaign_name, coalesce(campaign_status, 'Unknown') AS campaign_status,
        coalesce(campaign_channel_type, 'Unknown') AS campaign_channel_type,
        coalesce(bidding_strategy_type, 'Unknown') AS latest_bst, campaign_budget_eur,
        row_number() OVER (PARTITION BY account_id, campaign_id ORDER BY report_date DESC,
            coalesce(campaign_name, 'Unknown'), coalesce(campaign_status, 'Unknown'),
            coalesce(campaign_channel_type, 'Unknown'), coalesce(bidding_strategy_type, 'Unknown'),
            campaign_budget_eur ASC NULLS FIRST) AS rn
    FROM d
), agg AS (
    SELECT account_id, campaign_id, sum(cost_eur) AS cost_eur, CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(impressions) AS BIGINT) AS impressions, sum(conversions) AS conversions,
        sum(conversion_value_eur) AS conversion_value_eur,
        count(DISTINCT bidding_strategy_type) AS n_bst
    FROM d GROUP BY account_id, campaign_id
)
SELECT a.account_id, a.campaign_id, n.campaign_name, n.campaign_status, n.campaign_channel_type,
    CASE WHEN a.n_bst > 1 THEN 'Mixed (latest: ' || n.latest_bst || ')' ELSE n.latest_bst END AS bidding_strategy_type,
    n.campaign_budget_eur, a.cost_eur, a.clicks, a.impressions, a.conversions, a.conversion_value_eur,
    a.clicks / nullif(a.impressions, 0) AS ctr, a.cost_eur / nullif(a.clicks, 0) AS cpc,
    a.cost_eur / nullif(a.conversions, 0) AS cpa, a.conversion_value_eur / nullif(a.cost_eur, 0) AS roas,
    a.conversions / nullif(a.clicks, 0) AS conversion_rate
FROM agg a JOIN newest n ON n.account_id = a.account_id AND n.campaign_id = a.campaign_id AND n.rn = 1
ORDER BY a.cost_eur DESC NULLS LAST, a.conversions DESC NULLS LAST, a.account_id, a.campaign_id
LIMIT 250
