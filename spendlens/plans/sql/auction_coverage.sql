WITH b AS (SELECT min(date) AS min_date, max(date) AS max_date FROM auction_shares)
SELECT grain, min_date, max_date,
    count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END) AS accounts,
    count(DISTINCT CASE WHEN campaign_name <> '' THEN campaign_name END) AS campaigns,
    count(DISTINCT CASE WHEN display_url_domain <> '' THEN display_url_domain END) AS domains,
    count(*) AS row_count
FROM auction_shares, b GROUP BY grain, min_date, max_date
