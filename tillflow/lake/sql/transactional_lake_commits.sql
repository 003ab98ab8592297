SELECT
    cart_id, user_id, location, "timestamp", items, cart_total, chaos_type, discount_code,
    app_version, order_id, order_timestamp, delivery_speed, status
FROM {lake_with_new_orders}
