SELECT
    topic,
    partition_id,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_messages,
    arrived_at AS resumed_at
FROM {decoded_messages}
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_messages > 0
