SELECT
    order_id,
    location,
    serving_orders.delivery_speed,
    order_timestamp,
    delivery_timestamp,
    (epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60e6 AS delivery_minutes
FROM serving_orders JOIN serving_deliveries USING (order_id)
