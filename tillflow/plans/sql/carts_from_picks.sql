WITH picks AS (
    FROM cart_picks JOIN product_catalog USING (item_name)
    WHERE cart_id IS NOT NULL AND quantity >= 1
), lines AS (
    SELECT *, min(pick_id) OVER (PARTITION BY cart_id, item_name) AS first_pick
    FROM picks
    QUALIFY row_number() OVER (PARTITION BY cart_id, item_name ORDER BY pick_id DESC) = 1
)
SELECT
    cart_id,
    last(user_id ORDER BY pick_id) AS user_id,
    last(location ORDER BY pick_id) AS location,
    last(picked_at ORDER BY pick_id) AS "timestamp",
    list(struct_pack(
        category, item_name, unit_price := price, quantity, subtotal := round(price * quantity, 2)
    ) ORDER BY first_pick) AS items,
    round(sum(price * quantity), 2) AS cart_total
FROM lines
GROUP BY cart_id
