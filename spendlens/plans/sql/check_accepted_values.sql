SELECT 'campaign_snapshots' AS table_name, 'campaign_status' AS column_name, campaign_status AS value, count(*) AS row_count
FROM campaign_snapshots WHERE campaign_status NOT IN ('ENABLED', 'PAUSED', 'REMOVED') GROUP BY ALL
UNION ALL
SELECT 'ad_group_snapshots', 'ad_group_status', ad_group_status, count(*)
FROM ad_group_snapshots WHERE ad_group_status NOT IN ('ENABLED', 'PAUSED', 'REMOVED') GROUP BY ALL
UNION ALL
SELECT 'keyword_snapshots', 'ad_group_criterion_status', ad_group_criterion_status, count(*)
FROM keyword_snapshots WHERE ad_group_criterion_status NOT IN ('ENABLED', 'PAUSED', 'REMOVED') GROUP BY ALL
UNION ALL
SELECT 'search_term_stats', 'search_term_view_status', search_term_view_status, count(*)
FROM search_term_stats WHERE search_term_view_status NOT IN ('NONE', 'ADDED', 'EXCLUDED', 'ADDED_EXCLUDED') GROUP BY ALL
