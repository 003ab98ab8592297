-- The processor's views for clients that query PostgreSQL directly. Safe to run again.

CREATE OR REPLACE VIEW abandoned_carts (cart_id, user_id, cart_time, cart_items) AS
SELECT cart_id, user_id, "timestamp", items
FROM raw_carts
WHERE NOT EXISTS (SELECT 1 FROM live_orders WHERE live_orders.cart_id = raw_carts.cart_id)
UNION ALL
SELECT cart_id, user_id, "timestamp", items
FROM raw_carts
JOIN (SELECT cart_id FROM live_orders WHERE order_id IS NULL) AS unnumbered USING (cart_id);

CREATE OR REPLACE VIEW live_delivery_performance AS
WITH trips AS (
    SELECT
        date_trunc('hour', delivery_timestamp) AS window_start,
        live_orders.delivery_speed,
        extract(epoch FROM delivery_timestamp - order_timestamp) AS seconds
    FROM raw_deliveries
    JOIN live_orders USING (order_id)
)
SELECT
    window_start,
    delivery_speed,
    avg(seconds) / 60 AS avg_delivery_minutes,
    count(*) AS completed_deliveries
FROM trips
GROUP BY window_start, delivery_speed;

-- The views join on these columns, and upserts find their windows by them.
CREATE INDEX IF NOT EXISTS live_orders_by_cart ON live_orders (cart_id);
CREATE INDEX IF NOT EXISTS live_orders_by_order ON live_orders (order_id);
CREATE INDEX IF NOT EXISTS raw_deliveries_by_order ON raw_deliveries (order_id);
CREATE INDEX IF NOT EXISTS location_windows_by_start ON revenue_minute_windows (window_start);
CREATE INDEX IF NOT EXISTS category_windows_by_start ON revenue_category_windows (window_start);
