-- One row per item of each clean order.
SELECT order_id, order_timestamp, CAST(line_no AS INTEGER) AS line_no, line.*
FROM (
    SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS line_no
    FROM {clean_records}
    WHERE topic = 'orders'
)
