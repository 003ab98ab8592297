WITH kept AS MATERIALIZED (FROM {resume_after_stop})
SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    location,
    sum(cart_total) AS total_revenue,
    count(order_id) AS total_orders
FROM kept
WHERE date_trunc('minute', order_timestamp) + INTERVAL 1 MINUTE
    <= (SELECT date_trunc('milliseconds', max(order_timestamp)) - INTERVAL 5 MINUTES FROM kept)
GROUP BY ALL
