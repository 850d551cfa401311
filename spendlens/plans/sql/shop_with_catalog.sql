-- needs: shop_scoped, item_catalog
SELECT s.*, c.item_name AS catalog_name, c.item_brand AS catalog_brand, c.item_category AS catalog_category
FROM shop_scoped s LEFT JOIN item_catalog c ON c.item_id = s.itemId
