-- Each archived order once, by its earliest row.
SELECT *, CAST(order_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date
FROM lake_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp NULLS LAST) = 1
