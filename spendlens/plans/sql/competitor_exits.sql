-- needs: competitor_rows_weekly, competitor_buckets
WITH prev AS (
    SELECT domain, bucket_date, avg(share) AS mean_impr_share FROM competitor_rows_weekly, competitor_buckets
    WHERE previous IS NOT NULL AND bucket_date = previous GROUP BY ALL
), cur AS (
    SELECT DISTINCT domain FROM competitor_rows_weekly, competitor_buckets
    WHERE previous IS NOT NULL AND bucket_date = newest
)
SELECT * FROM prev WHERE domain NOT IN (SELECT domain FROM cur)
