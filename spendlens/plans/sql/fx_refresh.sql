SELECT
    trim(CURRENCY) AS currency,
    CAST(trim(TIME_PERIOD) AS DATE) AS report_date,
    TRY_CAST(trim(OBS_VALUE) AS DOUBLE) AS ecb_rate,
    round(1.0 / TRY_CAST(trim(OBS_VALUE) AS DOUBLE), 15) AS eur_exchange_rate,
    'ecb_daily' AS rate_source,
    TIMESTAMPTZ '2024-07-01 06:00:00+00' AS loaded_at
FROM fx_feed
WHERE trim(CURRENCY) <> ''
  AND regexp_full_match(trim(TIME_PERIOD), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(trim(TIME_PERIOD) AS DATE) IS NOT NULL
  AND TRY_CAST(trim(OBS_VALUE) AS DOUBLE) IS NOT NULL
  AND isfinite(TRY_CAST(trim(OBS_VALUE) AS DOUBLE))
  AND TRY_CAST(trim(OBS_VALUE) AS DOUBLE) > 0
