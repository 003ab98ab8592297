-- One valid record per topic, id and event time.
SELECT * FROM {decoded_messages}
WHERE valid
QUALIFY row_number() OVER (PARTITION BY topic, record_id, event_time ORDER BY arrived_at) = 1
