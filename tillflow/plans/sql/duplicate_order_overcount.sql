SELECT
    CAST(order_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date,
    location,
    count(*) AS booked_orders,
    sum(cart_total) AS booked_revenue,
    count(*) FILTER (booking > 1) AS extra_orders,
    coalesce(sum(cart_total) FILTER (booking > 1), 0) AS extra_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) AS booking
    FROM lake_orders
    WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
)
GROUP BY order_date, location
