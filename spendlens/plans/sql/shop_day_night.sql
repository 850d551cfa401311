-- needs: shop_scoped
SELECT CASE WHEN hour <= 6 THEN 'Night 00-06h' ELSE 'Day 07-23h' END AS segment, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov FROM shop_scoped GROUP BY 1
