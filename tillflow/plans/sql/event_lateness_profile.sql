WITH lags AS (
    SELECT topic, greatest(0, max(epoch_us(event_time)) OVER (
        PARTITION BY topic ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_time)) / 1e6 AS lag_seconds
    FROM {decoded_messages}
    WHERE event_time IS NOT NULL
), delays AS (
    SELECT topic, unnest([1, 5, 30, 60, 300, 10080]) AS delay_minutes
    FROM (SELECT unnest(['carts', 'orders', 'deliveries']) AS topic)
)
SELECT
    topic,
    delay_minutes,
    count(lag_seconds) AS messages,
    count(*) FILTER (lag_seconds > delay_minutes * 60) AS beyond_delay,
    coalesce(max(lag_seconds), 0) AS max_lag_seconds
FROM delays LEFT JOIN lags USING (topic)
GROUP BY topic, delay_minutes
