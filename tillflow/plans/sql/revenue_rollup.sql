SELECT
    CAST(3 - bit_count(grouping(order_date, location, category)) AS INTEGER) AS depth,
    order_date,
    location,
    category,
    coalesce(sum(subtotal), 0) AS revenue,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    count(DISTINCT order_id) AS total_orders
FROM {first_order_lines}
GROUP BY ROLLUP (order_date, location, category)
HAVING count(*) > 0
