SELECT
    window_end,
    count(*) AS total_sales,
    coalesce(sum(subtotal), 0) AS total_revenue,
    coalesce(avg(subtotal), 0) AS avg_price
FROM {sliding_lines}
GROUP BY window_end
