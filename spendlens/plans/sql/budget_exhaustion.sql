-- needs: healthy_accounts, account_fx_daily, campaign_latest
WITH h AS (
    SELECT transfer_source, CAST(customer_id AS VARCHAR) AS account_id, CAST(campaign_id AS VARCHAR) AS campaign_id,
        segments_date AS report_date, segments_hour AS hour, sum(metrics_cost_micros) AS micros
    FROM campaign_hourly_stats GROUP BY ALL
), r AS (
    SELECT h.*, a.client_id, a.account_name, a.currency, x.eur_exchange_rate AS rate,
        sum(h.micros) OVER (PARTITION BY h.transfer_source, h.account_id, h.campaign_id, h.report_date ORDER BY h.hour
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_micros
    FROM h
    JOIN healthy_accounts a ON a.account_id = h.account_id
    LEFT JOIN account_fx_daily x ON x.account_id = h.account_id AND x.report_date = h.report_date
), d AS (
    SELECT transfer_source, client_id, account_id, account_name, currency, campaign_id, report_date, rate,
        max(running_micros / 1e6) AS total_cost_original,
        min(CASE WHEN hour >= 7 AND micros / 1e6 * rate > 0.01 THEN hour END) AS first_active_hour,
        max(CASE WHEN hour >= 7 AND micros / 1e6 * rate > 0.01 THEN hour END) AS last_active_hour
    FROM r GROUP BY ALL
)
SELECT d.client_id, d.account_id, d.account_name, d.currency, d.campaign_id, c.campaign_name, d.report_date,
    d.total_cost_original, d.total_cost_original * d.rate AS total_cost_eur,
    CAST(d.first_active_hour AS BIGINT) AS first_active_hour, CAST(d.last_active_hour AS BIGINT) AS last_active_hour,
    coalesce(d.total_cost_original * d.rate >= 25 AND d.last_active_hour <= 20, false) AS budget_exhausted_flag
FROM d
LEFT JOIN campaign_latest c ON c.transfer_source = d.transfer_source AND c.account_id = d.account_id AND c.campaign_id = d.campaign_id
