WITH placed AS (
    SELECT
        *,
        CAST(date_trunc('week', order_date) AS DATE) AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {first_orders}
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS members FROM placed GROUP BY cohort_week
)
SELECT
    cohort_week,
    CAST((monday - cohort_week) // 7 AS INTEGER) AS week_no,
    count(DISTINCT user_id) AS active_users,
    sum(cart_total) AS revenue,
    count(DISTINCT user_id) / members AS retention
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, members
