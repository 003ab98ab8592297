-- Each line of a clean order once for each of the 15 windows that it falls into.
SELECT *, date_trunc('minute', order_timestamp) + to_minutes(unnest(range(1, 16))) AS window_end
FROM {clean_order_lines}
WHERE order_timestamp IS NOT NULL
