SELECT
    topic,
    partition_id,
    msg_offset,
    arrived_at,
    CASE
        WHEN NOT readable THEN 'unreadable' WHEN cart_total IS NULL THEN 'no_total'
        ELSE 'negative_total'
    END AS reason,
    payload
FROM {decoded_messages}
WHERE NOT (readable AND valid)
