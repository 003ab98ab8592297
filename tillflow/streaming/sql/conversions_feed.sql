SELECT order_id, order_timestamp AS order_time, line_no, item_name AS item, subtotal AS price
FROM {clean_order_lines}
