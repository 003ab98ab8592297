WITH RECURSIVE items AS MATERIALIZED (FROM {basket_items}),
total AS MATERIALIZED (SELECT count(DISTINCT order_id) AS n FROM items),
contained AS (
    SELECT DISTINCT order_id, CAST([] AS VARCHAR[]) AS item_set FROM items
    UNION ALL
    SELECT order_id, list_append(item_set, item_name) AS larger
    FROM contained JOIN items USING (order_id)
    WHERE len(item_set) = 0 OR item_name > item_set[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= (SELECT greatest(5, n / 2000) FROM total)
)
SELECT
    item_set,
    CAST(len(item_set) AS INTEGER) AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM contained
WHERE len(item_set) > 0
GROUP BY item_set
