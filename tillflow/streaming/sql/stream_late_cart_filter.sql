SELECT cart_id, "timestamp", user_id, cart_total, batch_hour
FROM {judged_messages}
WHERE topic = 'carts' AND fate = 'kept'
