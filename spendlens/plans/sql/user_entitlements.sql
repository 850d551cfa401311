WITH g AS (SELECT lower(trim(email)) AS email, * EXCLUDE (email) FROM app_grants WHERE is_active)
SELECT email,
    CASE WHEN bool_or(role = 'admin' OR client_id = '__all__') THEN 'admin' WHEN bool_or(role = 'editor') THEN 'editor' ELSE 'viewer' END AS role,
    bool_or(role = 'admin' OR client_id = '__all__') AS is_admin,
    list_sort(list_distinct(list(client_id))) AS clients, list_sort(list_distinct(list(account_id))) AS accounts
FROM g GROUP BY email
