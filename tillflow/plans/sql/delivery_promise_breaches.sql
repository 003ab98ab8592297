WITH trips AS (
    SELECT
        location,
        delivery_speed,
        CASE delivery_speed WHEN 'Urgent' THEN 120 WHEN 'Prime' THEN 2880 ELSE 10080 END
            AS promised_minutes,
        (epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60e6 - promised_minutes
            AS overrun
    FROM lake_deliveries
)
SELECT
    location,
    delivery_speed,
    promised_minutes,
    count(*) AS deliveries,
    count(*) FILTER (overrun > 0) AS breaches,
    count(*) FILTER (overrun > 0) / count(*) AS breach_rate,
    greatest(max(overrun), 0) AS worst_overrun_minutes
FROM trips
WHERE overrun IS NOT NULL
GROUP BY location, delivery_speed, promised_minutes
