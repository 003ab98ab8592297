WITH records AS (
    SELECT
        topic,
        count(*) AS copies,
        (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1e6 AS seconds
    FROM {decoded_messages}
    WHERE valid AND record_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY topic, record_id, event_time
)
SELECT
    topic,
    count(copies) AS records,
    count(*) FILTER (copies > 1) AS resent_records,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS extra_copies,
    count(*) FILTER (seconds > 300) AS resent_after_memory,
    coalesce(max(seconds), 0) AS max_resend_seconds
FROM (VALUES ('carts'), ('orders'), ('deliveries')) AS topics (topic)
LEFT JOIN records USING (topic)
GROUP BY topic
