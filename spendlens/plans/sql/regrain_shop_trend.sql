-- needs: shop_trend
WITH g AS (
    SELECT date_trunc('week', event_date)::DATE AS bucket_start, min(event_date) AS first_date, max(event_date) AS last_date,
        coalesce(sum(revenue), 0) AS revenue, CAST(coalesce(sum(items_viewed), 0) AS BIGINT) AS items_viewed,
        CAST(coalesce(sum(items_added_to_cart), 0) AS BIGINT) AS items_added_to_cart,
        CAST(coalesce(sum(items_purchased), 0) AS BIGINT) AS items_purchased, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders
    FROM shop_trend GROUP BY 1
)
SELECT bucket_start, first_date, last_date, CAST(isoyear(bucket_start) AS BIGINT) AS iso_year,
    CAST(week(bucket_start) AS BIGINT) AS iso_week, revenue, items_viewed, items_added_to_cart, items_purchased, orders,
    coalesce(revenue / nullif(orders, 0), 0) AS aov
FROM g
