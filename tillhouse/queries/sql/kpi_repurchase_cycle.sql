-- uses: orders_by_run
SELECT
    order_date AS report_date,
    ((200 * sum(order_date - previous_date) + count(*)) // (2 * count(*)) * 0.01)
        ::DECIMAL(12, 2) AS avg_days_to_repurchase,
    max(order_timestamp) AS last_processed_at
FROM orders_by_run
WHERE run = 3 AND previous_date IS NOT NULL
GROUP BY ALL
