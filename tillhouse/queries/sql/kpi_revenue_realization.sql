-- uses: mart_daily_revenue
SELECT
    report_date,
    (sign(delivered_revenue) * sign(daily_revenue) * 0.0001 * (
        (abs(delivered_revenue) * 2000000 + abs(daily_revenue) * 100)::HUGEINT
        // nullif(abs(daily_revenue) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS revenue_realization_rate,
    last_order_processed_at AS last_processed_at
FROM mart_daily_revenue
