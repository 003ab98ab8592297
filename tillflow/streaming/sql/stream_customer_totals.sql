SELECT
    user_id, count(*) AS total_orders, sum(cart_total) AS total_spent, count(topic) AS new_orders
FROM (
    FROM (
        FROM lake_orders
        UNION ALL BY NAME FROM {decoded_messages} WHERE topic = 'orders' AND valid
    )
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY topic NULLS FIRST, order_timestamp NULLS LAST
    ) = 1
)
WHERE user_id IS NOT NULL
GROUP BY user_id
