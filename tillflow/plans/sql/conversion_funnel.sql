WITH carts AS (
    SELECT
        CAST(min("timestamp") AT TIME ZONE 'UTC' AS DATE) AS cart_date,
        bool_or(ordered) AS was_ordered,
        cart_id IN (
            SELECT cart_id FROM serving_orders JOIN serving_deliveries USING (order_id)
        ) AS was_delivered
    FROM {flagged_carts}
    WHERE cart_id IS NOT NULL
    GROUP BY cart_id
)
SELECT
    cart_date,
    count(*) AS carts,
    count(*) FILTER (was_ordered) AS ordered,
    count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (was_ordered) / count(*) AS conversion_rate
FROM carts
GROUP BY cart_date
