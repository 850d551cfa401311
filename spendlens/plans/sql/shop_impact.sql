-- needs: shop_with_catalog
SELECT 'source_medium' AS driver, 'item' AS entity, sessionSourceMedium AS driver_value, catalog_name AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionSourceMedium IS NOT NULL AND catalog_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'source_medium' AS driver, 'category' AS entity, sessionSourceMedium AS driver_value, catalog_category AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionSourceMedium IS NOT NULL AND catalog_category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'source_medium' AS driver, 'brand' AS entity, sessionSourceMedium AS driver_value, catalog_brand AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionSourceMedium IS NOT NULL AND catalog_brand IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'campaign' AS driver, 'item' AS entity, sessionCampaignName AS driver_value, catalog_name AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionCampaignName IS NOT NULL AND catalog_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'campaign' AS driver, 'category' AS entity, sessionCampaignName AS driver_value, catalog_category AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionCampaignName IS NOT NULL AND catalog_category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'campaign' AS driver, 'brand' AS entity, sessionCampaignName AS driver_value, catalog_brand AS entity_value, sum(itemRevenue) AS revenue, CAST(sum(itemsViewed) AS BIGINT) AS items_viewed, CAST(sum(itemsAddedToCart) AS BIGINT) AS items_added_to_cart, CAST(sum(itemsPurchased) AS BIGINT) AS items_purchased, count(DISTINCT order_id) AS orders, sum(itemRevenue) / nullif(count(DISTINCT order_id), 0) AS aov
FROM shop_with_catalog WHERE sessionCampaignName IS NOT NULL AND catalog_brand IS NOT NULL GROUP BY ALL
