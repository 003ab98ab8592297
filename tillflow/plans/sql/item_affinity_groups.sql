WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([item_a, item_b]) AS member, unnest([item_b, item_a]) AS neighbour
    FROM {item_pair_affinity}
    WHERE together >= 3 AND together * 20 >= baskets_a + baskets_b - together
), reached AS (
    SELECT item_name, item_name AS member FROM {basket_items}
    UNION
    SELECT item_name, neighbour FROM reached JOIN links USING (member)
)
SELECT item_name, min(member) AS group_name, count(*) AS group_size
FROM reached
GROUP BY item_name
