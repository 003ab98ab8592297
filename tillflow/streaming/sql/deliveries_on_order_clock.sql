WITH judged AS (
    SELECT *, date_trunc('milliseconds', max(order_timestamp) OVER (
        ORDER BY epoch_us(batch_hour) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - INTERVAL 5 MINUTES AS watermark
    FROM {decoded_messages}
    WHERE topic = 'deliveries'
)
SELECT order_id, delivery_timestamp, delivery_speed, status
FROM judged
WHERE (order_timestamp <= watermark) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY order_id, delivery_timestamp, order_timestamp ORDER BY arrived_at
) = 1
