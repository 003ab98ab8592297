SELECT cart_id, "timestamp" AS cart_time, user_id, cart_total
FROM {clean_records} AS carts
WHERE topic = 'carts' AND "timestamp" IS NOT NULL AND NOT EXISTS (
    FROM {stream_cart_order_matches} AS matches
    WHERE matches.cart_id = carts.cart_id AND matches.cart_time = carts."timestamp"
)
