WITH records AS MATERIALIZED (FROM {clean_records}),
carts AS (FROM records WHERE topic = 'carts'),
placed AS (FROM records WHERE topic = 'orders'),
deliveries AS (FROM records WHERE topic = 'deliveries')
SELECT 'raw_carts' AS output_name, count(*) AS row_count FROM carts
UNION ALL SELECT 'live_orders', count(*) FROM placed
UNION ALL SELECT 'orders_lake', count(*) FROM placed
UNION ALL SELECT 'raw_deliveries', count(*) FROM deliveries
UNION ALL SELECT 'deliveries_lake', count(*) FROM deliveries
UNION ALL SELECT 'revenue_minute_windows', count(*) FROM {stream_revenue_by_location}
UNION ALL SELECT 'revenue_category_windows', count(*) FROM {stream_revenue_by_category}
UNION ALL SELECT 'abandoned_carts', count(*) FILTER (placed.order_id IS NULL)
    FROM carts LEFT JOIN placed USING (cart_id)
UNION ALL SELECT 'live_delivery_performance', count(*) FROM (
    SELECT DISTINCT date_trunc('hour', deliveries.delivery_timestamp), placed.delivery_speed
    FROM placed JOIN deliveries USING (order_id)
)
