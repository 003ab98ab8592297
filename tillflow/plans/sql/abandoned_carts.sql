SELECT cart_id, user_id, "timestamp" AS cart_time, items AS cart_items
FROM serving_carts LEFT JOIN (SELECT cart_id, order_id FROM serving_orders) USING (cart_id)
WHERE order_id IS NULL
