-- needs: competitor_rows_weekly
WITH n AS (SELECT max(bucket_date) AS newest FROM competitor_rows_weekly)
SELECT n.newest, (SELECT max(bucket_date) FROM competitor_rows_weekly WHERE bucket_date < n.newest) AS previous FROM n
