SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    category,
    sum(subtotal) AS category_revenue,
    CAST(sum(quantity) AS BIGINT) AS items_sold
FROM {clean_order_lines}
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
