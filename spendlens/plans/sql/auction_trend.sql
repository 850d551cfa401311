SELECT date AS bucket_date, count(*) AS row_count,
    avg(CASE WHEN NOT isnan(search_impr_share) THEN search_impr_share END) AS mean_impr_share,
    avg(CASE WHEN NOT isnan(search_overlap_rate) THEN search_overlap_rate END) AS mean_overlap_rate,
    avg(CASE WHEN NOT isnan(search_outranking_share) THEN search_outranking_share END) AS mean_outranking_share
FROM auction_shares WHERE grain = 'daily' GROUP BY date
