-- needs: shop_scoped
SELECT channel, sessionCampaignName AS campaign_name, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov FROM shop_scoped GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, orders DESC, channel ASC NULLS FIRST, campaign_name ASC NULLS FIRST LIMIT 30
