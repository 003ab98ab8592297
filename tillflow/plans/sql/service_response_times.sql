WITH firsts AS MATERIALIZED (
    SELECT topic, cart_id, min(arrived_at) AS seen FROM {decoded_messages}
    WHERE cart_id IS NOT NULL
    GROUP BY ALL
), hops AS (
    SELECT
        date_trunc('hour', placed.seen) AS window_start,
        (epoch_us(placed.seen) - epoch_us(made.seen)) / 1e6 AS to_order,
        (epoch_us(sent.seen) - epoch_us(placed.seen)) / 1e6 AS to_delivery
    FROM (FROM firsts WHERE topic = 'orders') AS placed
    LEFT JOIN (FROM firsts WHERE topic = 'carts') AS made USING (cart_id)
    LEFT JOIN (FROM firsts WHERE topic = 'deliveries') AS sent USING (cart_id)
)
SELECT
    window_start,
    count(*) AS ordered_carts,
    avg(to_order) AS avg_seconds_to_order,
    max(to_order) AS max_seconds_to_order,
    avg(to_delivery) AS avg_seconds_to_delivery,
    max(to_delivery) AS max_seconds_to_delivery,
    count(*) - count(to_delivery) AS unanswered_orders
FROM hops
GROUP BY window_start
