-- Whole days are replaced, so a date keeps its full figures as of the last run that reached it.
-- uses: orders_by_run
WITH days AS (
    SELECT
        run,
        order_date AS report_date,
        count(DISTINCT order_id) AS total_orders,
        sum(order_amount) AS daily_revenue,
        sum(if(order_status = 'delivered', order_amount, 0)) AS delivered_revenue,
        max(order_timestamp) AS last_order_processed_at,
        sum(if(is_repeat, order_amount, 0)) AS repeated
    FROM orders_by_run
    GROUP BY ALL
),
cycle_days AS (
    SELECT
        run,
        order_date AS report_date,
        ((200 * sum(order_date - previous_date) + count(*)) // (2 * count(*)) * 0.01)
            ::DECIMAL(12, 2) AS avg_days_to_repurchase,
        max(order_timestamp) AS last_processed_at
    FROM orders_by_run
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
),
stored AS (
    SELECT *, (SELECT max(last_order_processed_at) FROM days WHERE run < this.run) AS mark
    FROM days AS this
    WHERE mark IS NULL OR report_date >= (mark - INTERVAL 48 HOUR)::DATE
    QUALIFY run = max(run) OVER (PARTITION BY report_date)
),
stored_cycle AS (
    SELECT *, (SELECT max(last_processed_at) FROM cycle_days WHERE run < this.run) AS mark
    FROM cycle_days AS this
    WHERE mark IS NULL OR report_date >= (mark - INTERVAL 48 HOUR)::DATE
    QUALIFY run = max(run) OVER (PARTITION BY report_date)
)
SELECT
    stored.report_date, total_orders, daily_revenue, delivered_revenue,
    (sign(delivered_revenue) * sign(daily_revenue) * 0.0001 * (
        (abs(delivered_revenue) * 2000000 + abs(daily_revenue) * 100)::HUGEINT
        // nullif(abs(daily_revenue) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS revenue_realization_rate,
    (sign(repeated) * sign(daily_revenue) * 0.0001 * (
        (abs(repeated) * 2000000 + abs(daily_revenue) * 100)::HUGEINT
        // nullif(abs(daily_revenue) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS repeat_revenue_share,
    avg_days_to_repurchase
FROM stored
LEFT JOIN stored_cycle ON stored.report_date IS NOT DISTINCT FROM stored_cycle.report_date
