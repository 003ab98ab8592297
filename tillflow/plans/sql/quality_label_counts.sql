SELECT
    topic,
    if(readable, coalesce(chaos_type, 'CLEAN'), 'UNREADABLE') AS label,
    count(*) AS messages
FROM {decoded_messages}
GROUP BY ALL
