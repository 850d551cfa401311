-- needs: shop_scoped
SELECT channel, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemsAddedToCart) / nullif(sum(itemsViewed), 0) AS view_to_atc_rate, count(DISTINCT order_id) / nullif(sum(itemsViewed), 0) AS view_to_order_rate, count(DISTINCT order_id) / nullif(sum(itemsAddedToCart), 0) AS atc_to_order_rate FROM shop_scoped GROUP BY channel
