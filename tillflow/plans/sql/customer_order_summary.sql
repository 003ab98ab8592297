WITH favourites AS (
    SELECT user_id, category AS favourite_category
    FROM {first_order_lines}
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT
    user_id,
    count(*) AS total_orders,
    sum(cart_total) AS total_spent,
    min(order_timestamp) AS first_order,
    max(order_timestamp) AS last_order,
    favourite_category
FROM {first_orders} LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, favourite_category
