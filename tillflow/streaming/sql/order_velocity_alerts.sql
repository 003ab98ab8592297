SELECT
    user_id,
    time_bucket(INTERVAL 10 MINUTES, order_timestamp) AS window_start,
    count(DISTINCT order_id) AS distinct_orders,
    count(DISTINCT location) AS distinct_locations,
    max(cart_total) AS largest_total
FROM {decoded_messages}
WHERE topic = 'orders' AND valid
    AND order_id IS NOT NULL AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY user_id, window_start
HAVING distinct_orders >= 5
