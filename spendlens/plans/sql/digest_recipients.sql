WITH g AS (SELECT lower(trim(email)) AS email, * EXCLUDE (email) FROM app_grants WHERE is_active AND telegram_chat_id IS NOT NULL),
u AS (
    SELECT email, bool_or(role = 'admin' OR client_id = '__all__') AS is_admin,
        list_sort(list_distinct(list(client_id))) AS clients, list_sort(list_distinct(list(account_id))) AS accounts,
        min(telegram_chat_id) AS telegram_chat_id
    FROM g GROUP BY email
), r AS (
    SELECT *, row_number() OVER (PARTITION BY telegram_chat_id ORDER BY is_admin DESC, email) AS rn,
        count(*) OVER (PARTITION BY telegram_chat_id) AS emails_sharing
    FROM u
)
SELECT telegram_chat_id, email, is_admin, clients, accounts, emails_sharing FROM r WHERE rn = 1
