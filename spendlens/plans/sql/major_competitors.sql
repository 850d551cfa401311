-- needs: competitor_stats
(SELECT 'most_visible' AS kind, domain, row_count, mean_impr_share FROM competitor_stats
 ORDER BY row_count DESC, mean_impr_share DESC NULLS LAST, domain LIMIT 1)
UNION ALL
(SELECT 'strongest', domain, row_count, mean_impr_share FROM competitor_stats
 ORDER BY mean_impr_share DESC NULLS LAST, row_count DESC, domain LIMIT 1)
