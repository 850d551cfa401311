-- needs: fx_refresh
WITH feed AS (
    SELECT currency, report_date, max(eur_exchange_rate) AS rate
    FROM fx_refresh GROUP BY currency, report_date
), seed AS (
    SELECT trim(currency) AS currency, valid_from, max(eur_exchange_rate) AS rate, max(rate_source) AS src
    FROM fx_seed_rates GROUP BY 1, 2
), acc AS (
    SELECT client_id, account_id, trim(currency) AS currency FROM ad_accounts WHERE is_active
), spine AS (
    SELECT acc.*, CAST(t.d AS DATE) AS report_date
    FROM acc CROSS JOIN generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-07-02', INTERVAL 1 DAY) AS t(d)
), f AS (
    SELECT s.*, feed.report_date AS fdate, feed.rate AS frate
    FROM spine s ASOF LEFT JOIN feed ON s.currency = feed.currency AND s.report_date >= feed.report_date
), g AS (
    SELECT f.*, seed.valid_from AS sdate, seed.rate AS srate, seed.src AS ssrc
    FROM f ASOF LEFT JOIN seed ON f.currency = seed.currency AND f.report_date >= seed.valid_from
)
SELECT client_id, account_id, currency, report_date,
    CASE WHEN date_diff('day', fdate, report_date) <= 30 THEN frate ELSE srate END AS eur_exchange_rate,
    CASE WHEN date_diff('day', fdate, report_date) <= 30 THEN 'ecb_daily' ELSE ssrc END AS rate_source,
    CASE WHEN date_diff('day', fdate, report_date) <= 30 THEN fdate ELSE sdate END AS rate_date
FROM g
WHERE date_diff('day', fdate, report_date) <= 30 OR sdate IS NOT NULL
