-- needs: competitor_rows_daily
SELECT domain, count(*) AS row_count, avg(share) AS mean_impr_share FROM competitor_rows_daily GROUP BY domain
