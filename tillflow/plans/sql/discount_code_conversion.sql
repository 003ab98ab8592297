WITH carts AS (
    SELECT *, cart_id IN (
        SELECT cart_id FROM {decoded_messages}
        WHERE topic = 'orders' AND valid AND order_id IS NOT NULL
    ) AS was_ordered
    FROM {clean_records}
    WHERE topic = 'carts'
)
SELECT
    discount_code,
    app_version,
    count(*) AS carts,
    count(*) FILTER (was_ordered) AS ordered,
    count(*) FILTER (was_ordered) / count(*) AS conversion_rate,
    coalesce(sum(cart_total) FILTER (was_ordered), 0) AS ordered_value
FROM carts
GROUP BY discount_code, app_version
