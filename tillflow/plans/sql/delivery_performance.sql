SELECT
    date_trunc('hour', delivery_timestamp) AS window_start,
    delivery_speed,
    avg(delivery_minutes) AS avg_delivery_minutes,
    count(*) AS completed_deliveries
FROM {order_delivery_durations}
GROUP BY ALL
