SELECT
    order_id,
    delivery_timestamp,
    cart_total,
    CASE WHEN list_count(subtotals) = len(subtotals) THEN coalesce(list_sum(subtotals), 0) END
        AS line_total,
    CASE
        WHEN cart_total IS NULL THEN 'no_total'
        WHEN cart_total < 0 THEN 'negative_total'
        WHEN line_total IS NULL THEN 'unverifiable'
        WHEN abs(cart_total - line_total) > 0.005 THEN 'mismatch'
    END AS problem
FROM (SELECT *, list_transform(items, lambda line: line.subtotal) AS subtotals FROM lake_deliveries)
WHERE problem IS NOT NULL
