-- needs: overview_daily
WITH b AS (
    SELECT account_id, min(report_date) AS first_date, max(report_date) AS last_date FROM overview_daily GROUP BY ALL
), a AS (
    SELECT a.client_id, a.account_id, a.account_name, a.currency, b.first_date, b.last_date,
        coalesce(a.has_auction_insights, false) AS has_auction_insights, coalesce(a.has_ga4, false) AS has_ga4
    FROM ad_accounts a JOIN b ON b.account_id = a.account_id WHERE a.is_active
)
SELECT *, bool_or(has_auction_insights) OVER (PARTITION BY client_id) AS client_has_auction_insights,
    bool_or(has_ga4) OVER (PARTITION BY client_id) AS client_has_ga4
FROM a
