-- needs: shop_scoped, item_catalog
WITH g AS (
    SELECT coalesce(itemId, itemName) AS product_key, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov FROM shop_scoped GROUP BY 1
    ORDER BY revenue DESC NULLS LAST, orders DESC, product_key ASC NULLS FIRST LIMIT 30
)
SELECT g.product_key, c.item_name, c.item_brand, c.item_category, g.revenue, g.items_viewed, g.items_added_to_cart,
    g.items_purchased, g.orders, g.aov
FROM g LEFT JOIN item_catalog c ON c.item_id = g.product_key
