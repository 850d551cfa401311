WITH v AS (
    SELECT itemId AS item_id, itemName AS item_name,
        CASE WHEN itemBrand IS NULL OR trim(itemBrand) = '' OR trim(itemBrand) = '(not set)' THEN NULL ELSE itemBrand END AS brand,
        CASE WHEN itemCategory IS NULL OR trim(itemCategory) = '' OR trim(itemCategory) = '(not set)' THEN NULL ELSE itemCategory END AS category,
        itemRevenue, itemsViewed, itemsPurchased
    FROM shop_item_events
    WHERE itemId IS NOT NULL AND trim(itemId) <> '' AND itemName IS NOT NULL AND trim(itemName) <> ''
), n AS (
    SELECT item_id, item_name, row_number() OVER (PARTITION BY item_id
        ORDER BY coalesce(sum(itemRevenue), 0) DESC, coalesce(sum(itemsViewed), 0) DESC, coalesce(sum(itemsPurchased), 0) DESC, item_name) AS rn
    FROM v GROUP BY item_id, item_name
), b AS (
    SELECT item_id, brand, row_number() OVER (PARTITION BY item_id
        ORDER BY coalesce(sum(itemsViewed), 0) DESC, coalesce(sum(itemsPurchased), 0) DESC, coalesce(sum(itemRevenue), 0) DESC, brand) AS rn,
        count(*) OVER (PARTITION BY item_id) AS nb
    FROM v WHERE brand IS NOT NULL GROUP BY item_id, brand
), c AS (
    SELECT item_id, min(category) AS category, count(DISTINCT category) AS nc FROM v WHERE category IS NOT NULL GROUP BY item_id
)
SELECT n.item_id, n.item_name, b.brand AS item_brand,
    CASE WHEN b.nb = 1 THEN 'high' WHEN b.nb > 1 THEN 'derived_from_view_item' ELSE 'missing' END AS brand_confidence,
    CASE WHEN c.nc = 1 THEN c.category END AS item_category,
    CASE WHEN c.nc = 1 THEN 'ga4_single' ELSE 'missing' END AS category_source
FROM n LEFT JOIN b ON b.item_id = n.item_id AND b.rn = 1 LEFT JOIN c ON c.item_id = n.item_id
WHERE n.rn = 1
