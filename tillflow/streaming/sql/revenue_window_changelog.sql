SELECT
    batch_hour,
    window_start,
    location,
    sum(revenue) OVER so_far AS total_revenue,
    CAST(sum(placed) OVER so_far AS BIGINT) AS total_orders
FROM (
    SELECT
        batch_hour,
        date_trunc('minute', order_timestamp) AS window_start,
        location,
        sum(cart_total) AS revenue,
        count(order_id) AS placed
    FROM {resume_after_stop}
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY window_start, location ORDER BY batch_hour)
