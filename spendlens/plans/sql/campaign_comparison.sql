-- needs: campaign_daily
WITH d AS (
    SELECT * FROM campaign_daily WHERE report_date BETWEEN DATE '2024-05-02' AND DATE '2024-06-30'
), names AS (
    SELECT campaign_id, campaign_name, row_number() OVER (PARTITION BY campaign_id
        ORDER BY report_date DESC, campaign_name IS NULL, campaign_name) AS rn
    FROM d
), agg AS (
    SELECT campaign_id,
        coalesce(sum(CASE WHEN report_date >= DATE '2024-06-01' THEN cost_eur END), 0) AS current_cost_eur,
        coalesce(sum(CASE WHEN report_date < DATE '2024-06-01' THEN cost_eur END), 0) AS previous_cost_eur,
        coalesce(sum(CASE WHEN report_date >= DATE '2024-06-01' THEN conversion_value_eur END), 0) AS current_value_eur,
        coalesce(sum(CASE WHEN report_date < DATE '2024-06-01' THEN conversion_value_eur END), 0) AS previous_value_eur
    FROM d GROUP BY campaign_id
), r AS (
    SELECT a.*, n.campaign_name,
        current_value_eur / nullif(current_cost_eur, 0) AS current_roas,
        previous_value_eur / nullif(previous_cost_eur, 0) AS previous_roas
    FROM agg a JOIN names n ON n.campaign_id = a.campaign_id AND n.rn = 1
    WHERE current_cost_eur > 0 OR previous_cost_eur > 0
)
SELECT campaign_id, campaign_name, current_cost_eur, previous_cost_eur, current_value_eur, previous_value_eur,
    current_roas, previous_roas, current_value_eur - previous_value_eur AS value_delta,
    current_cost_eur - previous_cost_eur AS cost_delta, current_roas - previous_roas AS roas_delta
FROM r
