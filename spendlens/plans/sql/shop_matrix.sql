-- needs: shop_scoped
WITH spine AS (
    SELECT CAST(unnest(generate_series(DATE '2024-06-03', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS event_date
), cells AS (
    SELECT event_date, hour, sum(itemRevenue) AS value FROM shop_scoped GROUP BY ALL
)
SELECT s.event_date,
    max(CASE WHEN hour = 0 THEN value END) AS h00,
    max(CASE WHEN hour = 1 THEN value END) AS h01,
    max(CASE WHEN hour = 2 THEN value END) AS h02,
    max(CASE WHEN hour = 3 THEN value END) AS h03,
    max(CASE WHEN hour = 4 THEN value END) AS h04,
    max(CASE WHEN hour = 5 THEN value END) AS h05,
    max(CASE WHEN hour = 6 THEN value END) AS h06,
    max(CASE WHEN hour = 7 THEN value END) AS h07,
    max(CASE WHEN hour = 8 THEN value END) AS h08,
    max(CASE WHEN hour = 9 THEN value END) AS h09,
    max(CASE WHEN hour = 10 THEN value END) AS h10,
    max(CASE WHEN hour = 11 THEN value END) AS h11,
    max(CASE WHEN hour = 12 THEN value END) AS h12,
    max(CASE WHEN hour = 13 THEN value END) AS h13,
    max(CASE WHEN hour = 14 THEN value END) AS h14,
    max(CASE WHEN hour = 15 THEN value END) AS h15,
    max(CASE WHEN hour = 16 THEN value END) AS h16,
    max(CASE WHEN hour = 17 THEN value END) AS h17,
    max(CASE WHEN hour = 18 THEN value END) AS h18,
    max(CASE WHEN hour = 19 THEN value END) AS h19,
    max(CASE WHEN hour = 20 THEN value END) AS h20,
    max(CASE WHEN hour = 21 THEN value END) AS h21,
    max(CASE WHEN hour = 22 THEN value END) AS h22,
    max(CASE WHEN hour = 23 THEN value END) AS h23
FROM spine s LEFT JOIN cells c ON c.event_date = s.event_date
GROUP BY s.event_date
