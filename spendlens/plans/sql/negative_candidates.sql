-- needs: search_term_groups
SELECT * FROM search_term_groups
WHERE conversions = 0 AND cost_eur >= 15 AND clicks >= 10 AND search_term_status IS NOT NULL
    AND search_term_status <> 'ADDED_EXCLUDED'
