SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    location,
    sum(cart_total) AS total_revenue,
    count(order_id) AS total_orders,
    count(DISTINCT batch_hour) AS versions
FROM {resume_after_stop}
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
