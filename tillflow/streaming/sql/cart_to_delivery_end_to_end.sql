WITH messages AS MATERIALIZED (FROM {decoded_messages} WHERE topic = 'carts' AND valid),
carts AS (SELECT DISTINCT ON (cart_id, "timestamp") * FROM messages),
placed AS (
    SELECT DISTINCT ON (cart_id, arrived_at) * FROM messages
    WHERE CAST('0x' || md5(cart_id)[:8] AS BIGINT) % 100 < 30
), cart_totals AS (
    SELECT
        location,
        count(*) AS carts,
        count(*) - count(*) FILTER (cart_id IN (SELECT cart_id FROM placed)) AS abandoned
    FROM carts
    GROUP BY location
), order_totals AS (
    SELECT
        location,
        count(*) AS total_orders,
        sum(cart_total) AS revenue,
        count(DISTINCT cart_id) AS delivered
    FROM placed
    GROUP BY location
)
SELECT
    coalesce(c.location, o.location) AS location,
    coalesce(carts, 0) AS carts,
    coalesce(abandoned, 0) AS abandoned,
    coalesce(total_orders, 0) AS total_orders,
    coalesce(revenue, 0) AS revenue,
    coalesce(delivered, 0) AS delivered
FROM cart_totals c FULL JOIN order_totals o ON c.location IS NOT DISTINCT FROM o.location
