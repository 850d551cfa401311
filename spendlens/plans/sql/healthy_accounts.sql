-- needs: account_freshness
SELECT a.client_id, a.account_id, a.account_name, a.timezone, a.currency
FROM ad_accounts a
JOIN account_freshness h ON h.account_id = a.account_id AND h.freshness_status = 'healthy'
WHERE a.is_active
