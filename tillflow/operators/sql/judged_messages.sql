-- What becomes of each message if its topic is streamed with one batch per hour of arrival.
WITH messages AS MATERIALIZED (FROM {decoded_messages}), batches AS (
    SELECT topic, batch_hour, max(event_time) FILTER (valid) AS newest FROM messages GROUP BY ALL
), watermarks AS (
    SELECT
        topic,
        batch_hour,
        date_trunc('milliseconds', max(newest) OVER (
            PARTITION BY topic ORDER BY batch_hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) - INTERVAL 5 MINUTES AS watermark
    FROM batches
)
SELECT
    *,
    CASE
        WHEN NOT valid THEN 'invalid'
        WHEN event_time <= watermark THEN 'late'
        WHEN row_number() OVER (
            PARTITION BY topic, valid, record_id, event_time ORDER BY arrived_at
        ) > 1 THEN 'repeated'
        ELSE 'kept'
    END AS fate
FROM messages JOIN watermarks USING (topic, batch_hour)
