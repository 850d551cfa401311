-- needs: known_currencies
SELECT DISTINCT trim(currency) AS currency FROM ad_accounts
WHERE is_active AND trim(currency) NOT IN (SELECT currency FROM known_currencies)
