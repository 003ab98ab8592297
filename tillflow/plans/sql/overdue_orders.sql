WITH due AS (
    SELECT
        *,
        (SELECT max(order_timestamp) FROM lake_orders) AS as_of,
        order_timestamp + to_minutes(
            CASE delivery_speed WHEN 'Urgent' THEN 120 WHEN 'Prime' THEN 2880 ELSE 10080 END
        ) AS due_at
    FROM {first_orders}
)
SELECT
    order_id, user_id, location, due_at,
    (epoch_us(as_of) - epoch_us(due_at)) / 60e6 AS minutes_overdue
FROM due
WHERE due_at < as_of AND NOT EXISTS (
    FROM lake_deliveries d WHERE d.order_id = due.order_id AND d.delivery_timestamp <= due.as_of
)
