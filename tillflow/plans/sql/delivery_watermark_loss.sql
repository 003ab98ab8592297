WITH times AS (
    SELECT
        batch_hour,
        unnest(['delivery_timestamp', 'order_timestamp']) AS time_field,
        unnest([delivery_timestamp, order_timestamp]) AS stamp
    FROM {decoded_messages}
    WHERE topic = 'deliveries'
), judged AS (
    SELECT *, date_trunc('milliseconds', max(stamp) OVER (
        PARTITION BY time_field ORDER BY epoch_us(batch_hour)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - INTERVAL 5 MINUTES AS watermark
    FROM times
)
SELECT
    time_field,
    batch_hour,
    watermark,
    count(*) AS messages,
    count(*) FILTER (stamp <= watermark) AS late_messages
FROM judged
GROUP BY time_field, batch_hour, watermark
