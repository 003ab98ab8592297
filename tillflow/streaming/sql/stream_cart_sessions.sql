WITH carts AS (
    SELECT
        user_id,
        "timestamp",
        cart_total,
        "timestamp" > lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")
            + INTERVAL 30 MINUTES AS after_pause
    FROM {clean_records}
    WHERE topic = 'carts' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
    FROM carts
)
SELECT
    user_id,
    min("timestamp") AS first_cart,
    max("timestamp") AS last_cart,
    count(*) AS carts,
    sum(cart_total) AS cart_value
FROM numbered
GROUP BY user_id, visit
