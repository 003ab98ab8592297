SELECT cart_id, user_id, "timestamp" AS cart_time, items AS cart_items
FROM {flagged_carts}
WHERE NOT ordered
