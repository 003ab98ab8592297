-- Every message of the three topics with its record. Unreadable and ill-typed parts are null.
WITH messages AS (
    SELECT 'carts' AS topic, * FROM cart_messages
    UNION ALL SELECT 'orders', * FROM order_messages
    UNION ALL SELECT 'deliveries', * FROM delivery_messages
), texts AS (
    SELECT *, try(decode(msg_value)) AS payload FROM messages
), documents AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc FROM texts
), records AS (
    SELECT
        * EXCLUDE (doc),
        doc IS NOT NULL AS readable,
        date_trunc('hour', arrived_at) AS batch_hour,
        doc ->> 'cart_id' AS cart_id,
        doc ->> 'user_id' AS user_id,
        doc ->> 'location' AS location,
        try_cast((doc ->> 'timestamp') || 'Z' AS TIMESTAMPTZ) AS "timestamp",
        CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN from_json(
            doc -> 'items',
            '[{"category": "VARCHAR", "item_name": "VARCHAR", "unit_price": "DOUBLE",
               "quantity": "INTEGER", "subtotal": "DOUBLE"}]'
        ) END AS items,
        CASE WHEN json_type(doc, '$.cart_total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(doc ->> 'cart_total' AS DOUBLE) END AS cart_total,
        doc ->> 'chaos_type' AS chaos_type,
        doc ->> 'discount_code' AS discount_code,
        doc ->> 'app_version' AS app_version,
        doc ->> 'order_id' AS order_id,
        try_cast((doc ->> 'order_timestamp') || 'Z' AS TIMESTAMPTZ) AS order_timestamp,
        doc ->> 'delivery_speed' AS delivery_speed,
        doc ->> 'status' AS status,
        try_cast((doc ->> 'delivery_timestamp') || 'Z' AS TIMESTAMPTZ) AS delivery_timestamp
    FROM documents
)
SELECT
    *,
    if(topic = 'carts', cart_id, order_id) AS record_id,
    CASE topic
        WHEN 'carts' THEN "timestamp" WHEN 'orders' THEN order_timestamp ELSE delivery_timestamp
    END AS event_time,
    topic = 'deliveries' OR coalesce(cart_total >= 0, false) AS valid
FROM records
