SELECT
    cart_id,
    "timestamp",
    first(user_id ORDER BY arrived_at) AS user_id,
    first(cart_total ORDER BY arrived_at) AS cart_total,
    min(arrived_at) AS first_arrived_at,
    count(*) AS copies
FROM {judged_messages}
WHERE topic = 'carts' AND valid
GROUP BY cart_id, "timestamp"
HAVING bool_and(fate = 'late')
