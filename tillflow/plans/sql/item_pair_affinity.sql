WITH items AS MATERIALIZED (FROM {basket_items})
SELECT
    a.item_name AS item_a,
    b.item_name AS item_b,
    count(*) AS together,
    a.holders AS baskets_a,
    b.holders AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.holders, b.holders
HAVING count(*) >= 2
