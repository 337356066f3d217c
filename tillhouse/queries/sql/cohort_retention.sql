-- uses: current_orders
WITH bought AS (
    SELECT *,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(order_amount), 0) AS revenue,
    ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.0001)::DECIMAL(25, 4)
        AS retention_rate
FROM bought
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
