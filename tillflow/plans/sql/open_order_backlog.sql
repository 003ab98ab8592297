WITH spans AS (
    SELECT location, order_timestamp, (
        SELECT min(delivery_timestamp) FROM lake_deliveries d WHERE d.order_id = o.order_id
    ) AS delivered_at
    FROM {first_orders} AS o
    WHERE order_timestamp IS NOT NULL
), changes AS (
    SELECT location, date_trunc('hour', order_timestamp) AS window_start, 1 AS change FROM spans
    UNION ALL
    SELECT location, date_trunc('hour', greatest(order_timestamp, delivered_at)), -1
    FROM spans
    WHERE delivered_at IS NOT NULL
)
SELECT
    location,
    window_start,
    count(*) FILTER (change > 0) AS opened,
    count(*) FILTER (change < 0) AS closed,
    CAST(sum(sum(change)) OVER (PARTITION BY location ORDER BY window_start) AS BIGINT)
        AS open_orders
FROM changes
GROUP BY location, window_start
