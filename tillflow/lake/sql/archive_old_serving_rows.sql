WITH carts AS (
    SELECT *, "timestamp" >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AS recent FROM serving_carts
), deliveries AS (
    SELECT *, delivery_timestamp >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AS recent FROM serving_deliveries
), placed AS (
    SELECT *, order_timestamp >= TIMESTAMPTZ '2025-02-24 00:00:00+00'
        OR order_id IN (SELECT order_id FROM deliveries WHERE recent) AS recent
    FROM serving_orders
), purchases AS (
    SELECT cart_id FROM carts WHERE recent UNION SELECT cart_id FROM placed WHERE recent
), judged_orders AS (
    SELECT *, recent OR cart_id IN (FROM purchases) AS stays FROM placed
), judged AS (
    SELECT 'serving_carts' AS table_name, "timestamp" AS own_time,
        recent OR cart_id IN (FROM purchases) AS stays
    FROM carts
    UNION ALL SELECT 'serving_orders', order_timestamp, stays FROM judged_orders
    UNION ALL SELECT 'serving_deliveries', delivery_timestamp,
        recent OR order_id IN (SELECT order_id FROM judged_orders WHERE stays)
    FROM deliveries
)
SELECT table_name, CAST(own_time AS DATE) AS event_date,
    count(*) FILTER (stays) AS kept_rows, count(*) FILTER (stays IS NOT TRUE) AS archived_rows
FROM judged
GROUP BY ALL
