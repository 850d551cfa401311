-- needs: campaign_comparison
WITH w AS (
    SELECT 'winner' AS side, row_number() OVER (ORDER BY value_delta DESC, campaign_id) AS rank, *
    FROM campaign_comparison WHERE value_delta > 0
), l AS (
    SELECT 'loser' AS side, row_number() OVER (ORDER BY value_delta ASC, campaign_id) AS rank, *
    FROM campaign_comparison WHERE value_delta < 0
)
SELECT side, CAST(rank AS BIGINT) AS rank, campaign_id, campaign_name, current_value_eur, previous_value_eur, value_delta,
    current_cost_eur, roas_delta FROM w WHERE rank <= 20
UNION ALL
SELECT side, CAST(rank AS BIGINT), campaign_id, campaign_name, current_value_eur, previous_value_eur, value_delta,
    current_cost_eur, roas_delta FROM l WHERE rank <= 20
