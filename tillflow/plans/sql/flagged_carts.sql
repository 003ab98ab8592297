-- The stored carts, each with whether it has an order with an id.
SELECT *, EXISTS (
    FROM serving_orders
    WHERE serving_orders.cart_id = serving_carts.cart_id AND order_id IS NOT NULL
) AS ordered
FROM serving_carts
