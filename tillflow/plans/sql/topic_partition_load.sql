SELECT
    topic,
    partition_id,
    batch_hour AS window_start,
    count(*) AS messages,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
    max(key_messages) AS top_key_messages,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, batch_hour) AS topic_share
FROM (
    SELECT
        *,
        count(msg_key) OVER (PARTITION BY topic, partition_id, batch_hour, msg_key) AS key_messages
    FROM {decoded_messages}
)
GROUP BY topic, partition_id, batch_hour
