-- needs: overview_daily
WITH g AS (
    SELECT * FROM app_grants WHERE is_active AND lower(trim(email)) = 'ana.k@agency.example'
), adm AS (SELECT coalesce(bool_or(role = 'admin' OR client_id = '__all__'), false) AS is_admin FROM g)
SELECT o.client_id, o.account_id, o.report_date, o.cost_eur, o.clicks, o.conversions
FROM overview_daily o, adm
WHERE adm.is_admin OR EXISTS (
    SELECT 1 FROM g WHERE g.client_id = o.client_id AND (g.account_id = '__all__' OR g.account_id = o.account_id))
