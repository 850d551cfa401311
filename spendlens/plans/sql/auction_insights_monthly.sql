SELECT a.client_id, a.account_id, s.date AS report_month, s.display_url_domain AS competitor_domain,
    s.search_impr_share / 100 AS impression_share, s.search_overlap_rate / 100 AS overlap_rate,
    CAST(NULL AS DOUBLE) AS position_above_rate, s.search_outranking_share / 100 AS outranking_share
FROM auction_shares s JOIN ad_accounts a ON a.account_id = s.customer_id
WHERE s.grain = 'monthly'
