SELECT
    c.cart_id,
    c.user_id,
    c.cart_time,
    o.order_id AS next_order_id,
    o.order_timestamp AS next_order_time
FROM {abandoned_carts_strict} AS c
LEFT JOIN (FROM serving_orders WHERE order_id IS NOT NULL) AS o
    ON o.user_id = c.user_id
    AND o.order_timestamp > c.cart_time AND o.order_timestamp <= c.cart_time + INTERVAL 24 HOURS
WHERE c.cart_id IS NOT NULL AND c.user_id IS NOT NULL AND c.cart_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.cart_id, c.user_id, c.cart_time ORDER BY o.order_timestamp, o.order_id
) = 1
