WITH busy AS (
    SELECT location, date_trunc('hour', order_timestamp) AS window_start, sum(cart_total) AS sold
    FROM {first_orders}
    WHERE location IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY ALL
), every_hour AS (
    SELECT
        location,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
            AS window_start
    FROM busy
    GROUP BY location
), series AS (
    SELECT location, window_start, coalesce(sold, 0) AS revenue, list(coalesce(sold, 0)) OVER (
        PARTITION BY location ORDER BY window_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    ) AS previous
    FROM every_hour LEFT JOIN busy USING (location, window_start)
)
SELECT
    location,
    window_start,
    revenue,
    list_avg(previous) AS baseline,
    (revenue - baseline) / list_stddev_samp(previous) AS z_score
FROM series
WHERE len(previous) = 24 AND list_stddev_samp(previous) > 0.01 AND abs(z_score) > 3
