-- needs: data_freshness, alerts, digest_recipients
WITH g AS (SELECT DISTINCT lower(trim(email)) AS email, client_id, account_id FROM app_grants WHERE is_active),
v AS (
    SELECT DISTINCT r.telegram_chat_id, r.email, r.is_admin, f.account_id, f.account_name, f.freshness_status,
           f.last_data_date
    FROM digest_recipients r
    JOIN g ON g.email = r.email
    JOIN data_freshness f
      ON r.is_admin OR (f.client_id = g.client_id AND (g.account_id = '__all__' OR g.account_id = f.account_id))
),
a AS (SELECT account_id, alert_type, count(*) AS n FROM alerts WHERE report_date >= DATE '2024-06-30' GROUP BY ALL),
per_account AS (SELECT account_id, sum(n) AS n FROM a GROUP BY account_id),
statuses AS (SELECT * FROM (VALUES ('ok'), ('stale'), ('error'), ('backfilling')) s(item))
SELECT v.telegram_chat_id, v.email, v.is_admin, 'status' AS section, s.item, NULL::VARCHAR AS account_name,
       s.item AS freshness_status, NULL::DATE AS last_data_date,
       count(*) FILTER (WHERE v.freshness_status = s.item) AS accounts, NULL::BIGINT AS alerts
FROM v CROSS JOIN statuses s
GROUP BY v.telegram_chat_id, v.email, v.is_admin, s.item
UNION ALL
SELECT v.telegram_chat_id, v.email, v.is_admin, 'account', v.account_id, v.account_name, v.freshness_status,
       v.last_data_date, NULL, coalesce(p.n, 0)
FROM v LEFT JOIN per_account p USING (account_id)
WHERE v.freshness_status <> 'ok'
UNION ALL
SELECT v.telegram_chat_id, v.email, v.is_admin, 'alert', a.alert_type, NULL, NULL, NULL, NULL, sum(a.n)
FROM v JOIN a USING (account_id)
GROUP BY v.telegram_chat_id, v.email, v.is_admin, a.alert_type
