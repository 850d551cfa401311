SELECT trim(display_url_domain) AS domain, date AS bucket_date,
    CASE WHEN NOT isnan(search_impr_share) THEN search_impr_share END AS share
FROM auction_shares
WHERE grain = 'daily' AND trim(display_url_domain) <> '' AND lower(trim(display_url_domain)) <> 'you'
