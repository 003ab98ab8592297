-- The peak backlog is the most by which any run of batches gets more messages than it can take.
WITH batches AS (
    SELECT
        topic,
        interval_seconds,
        CAST(floor(epoch(arrived_at) / interval_seconds) AS BIGINT) AS batch,
        count(*) AS arrivals
    FROM (SELECT *, unnest([5, 30, 120, 300]) AS interval_seconds FROM {decoded_messages})
    GROUP BY ALL
), totals AS MATERIALIZED (
    SELECT *, sum(arrivals) OVER (PARTITION BY topic, interval_seconds ORDER BY batch) AS so_far
    FROM batches
), peaks AS (
    SELECT
        topic,
        interval_seconds,
        max(ending.arrivals) AS peak_arrivals,
        CAST(greatest(0, max(
            ending.so_far - starting.so_far + starting.arrivals
            - 15000 * (ending.batch - starting.batch + 1)
        )) AS BIGINT) AS peak_backlog
    FROM totals AS starting JOIN totals AS ending USING (topic, interval_seconds)
    WHERE starting.batch <= ending.batch
    GROUP BY ALL
)
SELECT *, CAST(ceil(peak_backlog / 15000) * interval_seconds AS BIGINT) AS extra_wait_seconds
FROM peaks
