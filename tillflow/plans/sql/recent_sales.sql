-- The sold lines of the 15 minutes up to the newest.
FROM live_conversions
WHERE order_time > (SELECT max(order_time) - INTERVAL 15 MINUTES FROM live_conversions)
