WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transfer_source, customer_id, campaign_id, ad_group_id
        ORDER BY loaded_at DESC, snapshot_date DESC, ad_group_name ASC NULLS LAST, ad_group_status, ad_group_type) AS rn
    FROM ad_group_snapshots
)
SELECT transfer_source, CAST(customer_id AS VARCHAR) AS account_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
    CAST(ad_group_id AS VARCHAR) AS ad_group_id, ad_group_name, ad_group_status, ad_group_type, loaded_at
FROM ranked WHERE rn = 1
