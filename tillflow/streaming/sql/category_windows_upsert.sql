SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    line.category AS category,
    sum(line.subtotal) AS category_revenue,
    CAST(sum(line.quantity) AS BIGINT) AS items_sold,
    max(batch_hour) AS last_batch_hour
FROM (
    SELECT *, unnest(items) AS line FROM {judged_messages}
    WHERE topic = 'orders' AND fate = 'kept' AND order_timestamp IS NOT NULL
)
GROUP BY ALL
