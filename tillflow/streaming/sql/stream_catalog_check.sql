SELECT
    order_id,
    order_timestamp,
    line_no,
    lines.item_name,
    unit_price,
    listed.price AS list_price,
    CASE
        WHEN listed.item_name IS NULL THEN 'unknown_item'
        WHEN lines.category IS DISTINCT FROM listed.category THEN 'wrong_category'
        WHEN unit_price IS NULL OR abs(unit_price - listed.price) > 0.005 THEN 'wrong_price'
    END AS problem
FROM {clean_order_lines} AS lines
LEFT JOIN product_catalog AS listed ON lines.item_name = listed.item_name
WHERE problem IS NOT NULL
