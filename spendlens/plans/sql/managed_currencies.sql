SELECT DISTINCT trim(CURRENCY) AS currency FROM fx_feed WHERE trim(CURRENCY) <> ''
