WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT 'keyword_stats' AS table_name, d AS missing_date FROM days WHERE d NOT IN (SELECT segments_date FROM keyword_stats)
UNION ALL
SELECT 'campaign_hourly_stats', d FROM days WHERE d NOT IN (SELECT segments_date FROM campaign_hourly_stats)
UNION ALL
SELECT 'search_term_stats', d FROM days WHERE d NOT IN (SELECT segments_date FROM search_term_stats)
UNION ALL
SELECT 'shop_item_events', d FROM days WHERE d NOT IN (SELECT CAST(dateHourMinute AS DATE) FROM shop_item_events)
