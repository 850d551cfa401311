-- needs: campaign_daily
WITH cur AS (
    SELECT report_date, sum(cost_eur) AS cost_eur, sum(conversion_value_eur) AS conversion_value_eur
    FROM campaign_daily WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY report_date
), prev AS (
    SELECT report_date, sum(cost_eur) AS cost_eur, sum(conversion_value_eur) AS conversion_value_eur
    FROM campaign_daily WHERE report_date BETWEEN DATE '2024-05-02' AND DATE '2024-05-31' GROUP BY report_date
), c AS (SELECT row_number() OVER (ORDER BY report_date) AS position, * FROM cur),
p AS (SELECT row_number() OVER (ORDER BY report_date) AS position, * FROM prev)
SELECT CAST(c.position AS BIGINT) AS position, c.report_date, c.cost_eur, c.conversion_value_eur,
    p.report_date AS previous_date, p.cost_eur AS previous_cost_eur, p.conversion_value_eur AS previous_value_eur
FROM c LEFT JOIN p ON p.position = c.position
