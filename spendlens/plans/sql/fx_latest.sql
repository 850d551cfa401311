-- needs: fx_refresh
WITH newest AS (
    SELECT currency, max(report_date) AS rate_date FROM fx_refresh GROUP BY currency
), feed_rate AS (
    SELECT n.currency, max(r.eur_exchange_rate) AS eur_exchange_rate, 'ecb_daily' AS rate_source, n.rate_date
    FROM newest n JOIN fx_refresh r ON r.currency = n.currency AND r.report_date = n.rate_date
    GROUP BY n.currency, n.rate_date
), seed AS (
    SELECT trim(currency) AS currency, eur_exchange_rate, rate_source, valid_from,
        row_number() OVER (PARTITION BY trim(currency) ORDER BY valid_from DESC, eur_exchange_rate DESC, rate_source DESC) AS rn
    FROM fx_seed_rates
)
SELECT currency, eur_exchange_rate, rate_source, rate_date FROM feed_rate
UNION ALL
SELECT currency, eur_exchange_rate, rate_source, valid_from AS rate_date FROM seed
WHERE rn = 1 AND currency NOT IN (SELECT currency FROM feed_rate)
