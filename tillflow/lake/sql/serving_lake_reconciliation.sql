WITH serving AS (
    SELECT order_id, order_timestamp, list(cart_total) AS totals FROM serving_orders GROUP BY ALL
)
SELECT
    coalesce(s.order_id, l.order_id) AS order_id,
    coalesce(s.order_timestamp, l.order_timestamp) AS order_timestamp,
    coalesce(len(totals), 0) AS serving_rows,
    CAST(l.cart_total IS NOT NULL AS BIGINT) AS lake_rows,
    CASE
        WHEN lake_rows = 0 THEN 'missing_in_lake'
        WHEN serving_rows = 0 THEN 'missing_in_serving'
        WHEN list_max(list_transform(totals, lambda total: abs(total - l.cart_total))) > 0.005
            THEN 'total_differs'
        WHEN serving_rows > 1 THEN 'doubled_in_serving'
    END AS finding
FROM serving s FULL JOIN lake_orders l
    ON s.order_id IS NOT DISTINCT FROM l.order_id
    AND s.order_timestamp IS NOT DISTINCT FROM l.order_timestamp
WHERE finding IS NOT NULL
