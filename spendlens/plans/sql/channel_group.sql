SELECT dateHourMinute AS event_time, sessionSourceMedium,
    CASE WHEN lower(sessionSourceMedium) = 'google / cpc' THEN 'Google Ads'
         WHEN sessionSourceMedium = '(direct) / (none)' THEN 'Direct'
         WHEN ends_with(lower(sessionSourceMedium), ' / organic') THEN 'Organic'
         WHEN ends_with(lower(sessionSourceMedium), ' / referral') THEN 'Referral'
         WHEN ends_with(lower(sessionSourceMedium), ' / email') THEN 'Email'
         ELSE 'Other' END AS channel
FROM shop_item_events
