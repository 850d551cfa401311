-- needs: search_term_groups
SELECT * FROM search_term_groups
WHERE conversions > 0 AND search_term_status IS NOT NULL AND search_term_status NOT IN ('ADDED', 'ADDED_EXCLUDED')
