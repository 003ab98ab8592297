SELECT
    order_date,
    location,
    CAST(row_number() OVER (
        PARTITION BY order_date, location ORDER BY round(sum(subtotal), 2) DESC, item_name
    ) AS INTEGER) AS item_rank,
    item_name,
    count(*) AS total_sales,
    sum(subtotal) AS total_revenue
FROM {first_order_lines}
WHERE order_date IS NOT NULL AND item_name IS NOT NULL AND subtotal IS NOT NULL
GROUP BY order_date, location, item_name
QUALIFY item_rank <= 5
