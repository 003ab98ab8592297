SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    location,
    sum(cart_total) AS total_revenue,
    count(order_id) AS total_orders
FROM lake_orders
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
