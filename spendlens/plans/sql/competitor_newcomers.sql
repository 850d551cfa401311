-- needs: competitor_rows_weekly, competitor_buckets
WITH cur AS (
    SELECT domain, bucket_date, avg(share) AS mean_impr_share FROM competitor_rows_weekly, competitor_buckets
    WHERE previous IS NOT NULL AND bucket_date = newest GROUP BY ALL
), prev AS (
    SELECT DISTINCT domain FROM competitor_rows_weekly, competitor_buckets
    WHERE previous IS NOT NULL AND bucket_date = previous
)
SELECT * FROM cur WHERE domain NOT IN (SELECT domain FROM prev)
