SELECT
    date_trunc('hour', delivery_timestamp) AS window_start,
    delivery_speed,
    avg((epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60e6) AS avg_delivery_minutes,
    count(*) AS completed_deliveries
FROM lake_deliveries
WHERE order_timestamp IS NOT NULL AND delivery_timestamp IS NOT NULL
GROUP BY ALL
