SELECT *, count(*) OVER (PARTITION BY window_start, location) AS versions
FROM revenue_window_log
QUALIFY row_number() OVER (
    PARTITION BY window_start, location ORDER BY total_orders DESC, total_revenue DESC
) = 1
