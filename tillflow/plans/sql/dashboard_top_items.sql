SELECT
    CAST(row_number() OVER (
        ORDER BY round(sum(price), 2) DESC NULLS LAST, item NULLS LAST
    ) AS INTEGER) AS item_rank,
    item,
    count(*) AS total_sales,
    sum(price) AS total_revenue
FROM {recent_sales}
GROUP BY item
QUALIFY item_rank <= 5
