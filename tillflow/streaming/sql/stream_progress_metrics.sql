SELECT
    topic,
    batch_hour,
    watermark,
    count(*) AS input_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'late') AS late_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'kept') AS output_rows
FROM {judged_messages}
GROUP BY ALL
