SELECT
    count(*) AS total_orders,
    coalesce(sum(price), 0) AS total_revenue,
    coalesce(avg(price), 0) AS avg_order_value
FROM {recent_sales}
