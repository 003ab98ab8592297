SELECT order_id, delivery_timestamp, delivery_speed, status
FROM {clean_records}
WHERE topic = 'deliveries'
