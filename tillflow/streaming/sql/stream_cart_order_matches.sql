WITH records AS MATERIALIZED (FROM {clean_records})
SELECT
    c.cart_id,
    c."timestamp" AS cart_time,
    o.order_id,
    o.order_timestamp,
    c.user_id,
    c.cart_total,
    (epoch_us(o.order_timestamp) - epoch_us(c."timestamp")) / 1e6 AS seconds_to_order
FROM records c JOIN records o USING (cart_id)
WHERE c.topic = 'carts' AND o.topic = 'orders' AND o.order_id IS NOT NULL
    AND seconds_to_order BETWEEN 0 AND 1800
