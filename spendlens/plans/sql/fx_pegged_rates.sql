-- needs: fx_refresh
WITH has_eur AS (SELECT count(*) > 0 AS yes FROM fx_refresh WHERE currency = 'EUR'),
d AS (SELECT DISTINCT report_date FROM fx_refresh)
SELECT currency, report_date, ecb_rate, eur_exchange_rate, rate_source FROM fx_refresh
UNION ALL
SELECT 'EUR', report_date, 1.0, 1.0, 'pegged' FROM d, has_eur WHERE NOT yes
UNION ALL
SELECT 'BGN', report_date, 1.95583, round(1.0 / 1.95583, 15), 'pegged' FROM d, has_eur WHERE NOT yes
