-- needs: shop_scoped
WITH g AS (
    SELECT date_trunc('month', event_date)::DATE AS month, channel, sum(itemRevenue) AS revenue,
        count(DISTINCT order_id) AS orders
    FROM shop_scoped GROUP BY ALL
)
SELECT month, channel, revenue, orders,
    revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share,
    orders / nullif(sum(orders) OVER (PARTITION BY month), 0) AS order_share
FROM g
