SELECT
    date_trunc('hour', order_timestamp) AS window_start,
    location,
    sum(cart_total) AS total_revenue,
    count(order_id) AS total_orders,
    count(topic) AS live_rows
FROM {lake_with_new_orders}
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
