WITH sent AS MATERIALIZED (FROM {decoded_messages} WHERE topic = 'orders'),
known AS (
    SELECT order_id, order_timestamp, true AS is_known FROM lake_orders
    UNION SELECT order_id, order_timestamp, true FROM sent WHERE valid
),
rejected AS (
    SELECT *, order_id IS NOT NULL AND order_timestamp IS NOT NULL
        AND coalesce(list_bool_and([coalesce(line.subtotal >= 0, false) FOR line IN items]), false) AS usable
    FROM sent LEFT JOIN known USING (order_id, order_timestamp)
    WHERE NOT valid
)
SELECT partition_id, msg_offset, order_id, order_timestamp, cart_total AS old_total,
    CASE WHEN NOT usable THEN 'unrepairable'
         WHEN is_known THEN 'known'
         WHEN row_number() OVER (
             PARTITION BY order_id, order_timestamp, usable ORDER BY arrived_at, partition_id, msg_offset
         ) = 1 THEN 'repaired'
         ELSE 'repeat' END AS outcome,
    CASE WHEN outcome = 'repaired' THEN round(list_sum([line.subtotal FOR line IN items]), 2) END AS new_total
FROM rejected
