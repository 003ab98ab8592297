SELECT order_id, order_timestamp, location, cart_total, batch_hour
FROM {judged_messages}
WHERE topic = 'orders' AND fate = 'kept'
