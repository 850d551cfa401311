-- needs: fx_refresh, managed_currencies
WITH w AS (
    SELECT m.currency, max(r.report_date) AS watermark FROM managed_currencies m
    LEFT JOIN fx_refresh r ON r.currency = m.currency GROUP BY m.currency
), s AS (
    SELECT currency, watermark, least(DATE '2024-06-24', CAST(watermark - INTERVAL 2 DAY AS DATE)) AS raw_start FROM w
)
SELECT currency, watermark,
    CASE WHEN watermark IS NULL THEN DATE '2024-06-24' WHEN raw_start < DATE '2023-05-28' THEN DATE '2023-05-28' ELSE raw_start END AS start_date,
    DATE '2024-07-01' AS end_date,
    CASE WHEN watermark IS NULL THEN 'no_existing_rows' WHEN raw_start < DATE '2023-05-28' THEN 'catchup_capped'
         WHEN raw_start = DATE '2024-06-24' THEN 'steady_state' ELSE 'watermark_catchup' END AS reason
FROM s
