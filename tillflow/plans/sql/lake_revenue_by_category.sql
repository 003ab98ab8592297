SELECT
    date_trunc('minute', order_timestamp) AS window_start,
    line.category AS category,
    sum(line.subtotal) AS category_revenue,
    CAST(sum(line.quantity) AS BIGINT) AS items_sold
FROM (SELECT order_timestamp, unnest(items) AS line FROM lake_orders)
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
