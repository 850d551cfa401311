-- needs: campaign_comparison
SELECT * FROM campaign_comparison ORDER BY value_delta DESC, current_cost_eur DESC, campaign_id LIMIT 120
