WITH messages AS MATERIALIZED (FROM {decoded_messages} WHERE valid), placed AS (
    FROM (FROM lake_orders UNION ALL BY NAME FROM messages WHERE topic = 'orders')
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY
            order_timestamp NULLS LAST, user_id NULLS FIRST, cart_total, delivery_speed NULLS FIRST
    ) = 1
), delivered AS (
    SELECT order_id, min(delivery_timestamp) AS delivered_at
    FROM (FROM lake_deliveries UNION ALL BY NAME FROM messages WHERE topic = 'deliveries')
    GROUP BY order_id
)
SELECT
    placed.order_id, order_timestamp, user_id, cart_total, delivery_speed,
    if(delivered.order_id IS NULL, 'Pending', 'Delivered') AS status,
    delivered_at AS delivery_timestamp
FROM placed LEFT JOIN delivered ON placed.order_id = delivered.order_id
