WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transfer_source, customer_id, campaign_id
        ORDER BY loaded_at DESC, snapshot_date DESC, campaign_name ASC NULLS LAST,
            campaign_status, campaign_serving_status, campaign_advertising_channel_type,
            campaign_advertising_channel_sub_type, campaign_bidding_strategy_type, campaign_budget_amount_micros) AS rn
    FROM campaign_snapshots
)
SELECT transfer_source, CAST(customer_id AS VARCHAR) AS account_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
    campaign_name, campaign_status, campaign_serving_status,
    campaign_advertising_channel_type AS campaign_channel_type,
    campaign_advertising_channel_sub_type AS campaign_channel_sub_type,
    campaign_bidding_strategy_type AS bidding_strategy_type,
    campaign_budget_amount_micros / 1e6 AS campaign_budget, loaded_at
FROM ranked WHERE rn = 1
