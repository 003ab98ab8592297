WITH records AS MATERIALIZED (FROM {clean_records}), pairs AS (
    SELECT
        date_trunc('hour', d.delivery_timestamp) AS window_start,
        o.delivery_speed,
        (epoch_us(d.delivery_timestamp) - epoch_us(o.order_timestamp)) / 60e6 AS minutes_taken
    FROM records o JOIN records d USING (order_id)
    WHERE o.topic = 'orders' AND d.topic = 'deliveries'
)
SELECT
    window_start,
    delivery_speed,
    avg(minutes_taken) AS avg_delivery_minutes,
    count(*) AS completed_deliveries
FROM pairs
WHERE minutes_taken BETWEEN 0 AND 10080
GROUP BY ALL
