SELECT
    window_end,
    CAST(row_number() OVER (
        PARTITION BY window_end ORDER BY round(sum(subtotal), 2) DESC, item_name
    ) AS INTEGER) AS item_rank,
    item_name AS item,
    count(*) AS total_sales,
    sum(subtotal) AS total_revenue
FROM {sliding_lines}
WHERE item_name IS NOT NULL AND subtotal IS NOT NULL
GROUP BY window_end, item_name
QUALIFY item_rank <= 5
