WITH judged AS MATERIALIZED (FROM {judged_messages}),
batches AS (
    SELECT row_number() OVER (ORDER BY batch_hour NULLS FIRST) - 1 AS batch_no, batch_hour
    FROM (SELECT batch_hour FROM judged UNION SELECT NULL)
),
stored AS (
    SELECT batch_no, judged.* FROM batches JOIN judged ON judged.batch_hour <= batches.batch_hour
    WHERE fate = 'kept'
),
placed AS (FROM stored WHERE topic = 'orders'),
abandoned AS (
    SELECT batch_no, count(*) FILTER (placed.order_id IS NULL) AS carts
    FROM (FROM stored WHERE topic = 'carts') LEFT JOIN placed USING (batch_no, cart_id)
    GROUP BY batch_no
),
delivered AS (
    SELECT batch_no, count(*) AS pairs,
        count(DISTINCT (date_trunc('hour', deliveries.delivery_timestamp), placed.delivery_speed)) AS hours
    FROM (FROM stored WHERE topic = 'deliveries') deliveries JOIN placed USING (batch_no, order_id)
    GROUP BY batch_no
)
SELECT batch_no, batch_hour, coalesce(carts, 0) AS abandoned_rows,
    coalesce(pairs, 0) AS completed_deliveries, coalesce(hours, 0) AS delivery_windows
FROM batches LEFT JOIN abandoned USING (batch_no) LEFT JOIN delivered USING (batch_no)
