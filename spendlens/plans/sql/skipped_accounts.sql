-- needs: account_freshness
SELECT *, 'lag_exceeds_threshold' AS exclusion_reason, TIMESTAMPTZ '2024-07-01 06:00:00+00' AS evaluated_at
FROM account_freshness WHERE freshness_status = 'stale'
