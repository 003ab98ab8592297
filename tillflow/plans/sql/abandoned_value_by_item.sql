WITH carts AS (
    SELECT *, row_number() OVER () AS cart_no FROM (SELECT DISTINCT * FROM {flagged_carts})
), lines AS (
    SELECT cart_no, ordered, unnest(from_json(
        CASE WHEN try(json_type(items)) = 'ARRAY' THEN items END,
        '[{"item_name": "VARCHAR", "quantity": "INTEGER", "subtotal": "DOUBLE"}]'
    ), recursive := true)
    FROM carts
)
SELECT
    item_name,
    count(DISTINCT cart_no) AS carts,
    count(DISTINCT cart_no) FILTER (NOT ordered) AS abandoned_carts,
    CAST(coalesce(sum(quantity) FILTER (NOT ordered), 0) AS BIGINT) AS abandoned_units,
    coalesce(sum(subtotal) FILTER (NOT ordered), 0) AS abandoned_value
FROM lines
WHERE item_name IS NOT NULL
GROUP BY item_name
