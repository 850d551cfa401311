-- needs: fx_refresh
SELECT currency, min(d) AS first_rate_date FROM (
    SELECT trim(currency) AS currency, report_date AS d FROM fx_refresh
    UNION ALL SELECT trim(currency), valid_from FROM fx_seed_rates) GROUP BY currency
