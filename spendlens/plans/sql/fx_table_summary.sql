-- needs: fx_refresh
SELECT currency, count(*) AS row_count, min(report_date) AS first_date, max(report_date) AS last_date
FROM fx_refresh GROUP BY currency
