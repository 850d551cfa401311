SELECT account_name, customer_id, date AS bucket_date, campaign_name, display_url_domain,
    search_impr_share, search_overlap_rate, search_outranking_share
FROM auction_shares WHERE grain = 'daily'
