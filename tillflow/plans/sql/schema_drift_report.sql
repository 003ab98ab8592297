SELECT
    topic,
    field_name,
    field_name IN (
        'cart_id', 'user_id', 'location', 'timestamp', 'items', 'cart_total', 'chaos_type',
        'discount_code', 'app_version'
    )
    OR topic <> 'carts'
        AND field_name IN ('order_id', 'order_timestamp', 'delivery_speed', 'status')
    OR topic = 'deliveries' AND field_name = 'delivery_timestamp' AS declared,
    count(*) AS messages,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(json_keys(if(readable, payload, NULL)))) AS field_name
    FROM {decoded_messages}
)
GROUP BY topic, field_name
