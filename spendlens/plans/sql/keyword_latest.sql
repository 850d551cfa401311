WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transfer_source, customer_id, campaign_id, ad_group_id, ad_group_criterion_criterion_id
        ORDER BY loaded_at DESC, snapshot_date DESC, ad_group_criterion_keyword_text ASC NULLS LAST,
            ad_group_criterion_keyword_match_type, ad_group_criterion_negative, ad_group_criterion_status,
            ad_group_criterion_quality_info_quality_score, ad_group_criterion_quality_info_creative_quality_score,
            ad_group_criterion_quality_info_post_click_quality_score, ad_group_criterion_quality_info_search_predicted_ctr,
            ad_group_criterion_position_estimates_first_page_cpc_micros,
            ad_group_criterion_position_estimates_top_of_page_cpc_micros) AS rn
    FROM keyword_snapshots
)
SELECT transfer_source, CAST(customer_id AS VARCHAR) AS account_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
    CAST(ad_group_id AS VARCHAR) AS ad_group_id, CAST(ad_group_criterion_criterion_id AS VARCHAR) AS keyword_id,
    ad_group_criterion_keyword_text AS keyword_text, ad_group_criterion_keyword_match_type AS match_type,
    ad_group_criterion_negative AS is_negative, ad_group_criterion_status AS keyword_status,
    ad_group_criterion_quality_info_quality_score AS quality_score,
    ad_group_criterion_quality_info_creative_quality_score AS creative_quality,
    ad_group_criterion_quality_info_post_click_quality_score AS post_click_quality,
    ad_group_criterion_quality_info_search_predicted_ctr AS predicted_ctr,
    ad_group_criterion_position_estimates_first_page_cpc_micros / 1e6 AS first_page_cpc,
    ad_group_criterion_position_estimates_top_of_page_cpc_micros / 1e6 AS top_of_page_cpc,
    loaded_at
FROM ranked WHERE rn = 1
