WITH orders AS (
    SELECT
        order_id,
        order_timestamp,
        first(location ORDER BY arrived_at) AS location,
        first(cart_total ORDER BY arrived_at) AS cart_total,
        bool_and(fate = 'late') AS is_lost
    FROM {judged_messages}
    WHERE topic = 'orders' AND valid AND order_timestamp IS NOT NULL
    GROUP BY order_id, order_timestamp
)
SELECT
    date_trunc('hour', order_timestamp) AS window_start,
    location,
    sum(cart_total) AS total_revenue,
    count(order_id) AS total_orders,
    coalesce(sum(cart_total) FILTER (is_lost), 0) AS lost_revenue,
    count(order_id) FILTER (is_lost) AS lost_orders
FROM orders
GROUP BY ALL
