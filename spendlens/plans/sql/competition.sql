-- needs: auction_insights_monthly
SELECT client_id, account_id, report_month, competitor_domain, impression_share, overlap_rate, outranking_share
FROM auction_insights_monthly WHERE report_month BETWEEN DATE '2024-06-01' AND DATE '2024-06-01'
ORDER BY report_month DESC, impression_share DESC NULLS LAST, account_id ASC NULLS FIRST, competitor_domain ASC NULLS FIRST
LIMIT 60
