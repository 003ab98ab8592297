-- The lake's orders, and the clean streamed orders that it lacks; only those have a topic.
FROM lake_orders
UNION ALL BY NAME
FROM {clean_records} AS live
WHERE topic = 'orders' AND NOT EXISTS (
    FROM lake_orders
    WHERE lake_orders.order_id IS NOT DISTINCT FROM live.order_id
        AND lake_orders.order_timestamp IS NOT DISTINCT FROM live.order_timestamp
)
