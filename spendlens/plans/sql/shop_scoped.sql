SELECT *, CAST(dateHourMinute AS DATE) AS event_date, CAST(hour(dateHourMinute) AS BIGINT) AS hour,
    CASE WHEN lower(sessionSourceMedium) = 'google / cpc' THEN 'Google Ads'
         WHEN sessionSourceMedium = '(direct) / (none)' THEN 'Direct'
         WHEN ends_with(lower(sessionSourceMedium), ' / organic') THEN 'Organic'
         WHEN ends_with(lower(sessionSourceMedium), ' / referral') THEN 'Referral'
         WHEN ends_with(lower(sessionSourceMedium), ' / email') THEN 'Email'
         ELSE 'Other' END AS channel,
    CASE WHEN itemsPurchased > 0 AND transactionId IS NOT NULL AND transactionId <> '(not set)' THEN transactionId END AS order_id
FROM shop_item_events
WHERE CAST(dateHourMinute AS DATE) BETWEEN DATE '2024-06-03' AND DATE '2024-06-30'
