-- uses: current_orders
WITH purchases AS (
    SELECT *, row_number() OVER history > 1 AS is_repeat,
        order_date - lag(order_date) OVER history AS gap
    FROM current_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_timestamp NULLS LAST, order_id)
),
days AS (
    SELECT
        order_date AS report_date,
        count(*) AS total_orders,
        sum(order_amount) AS daily_revenue,
        sum(if(order_status = 'delivered', order_amount, 0)) AS delivered_revenue,
        sum(if(is_repeat, order_amount, 0)) AS repeated,
        (200 * sum(gap) + count(gap)) // nullif(2 * count(gap), 0) * 0.01 AS mean_gap
    FROM purchases
    GROUP BY ALL
)
SELECT
    report_date, total_orders, daily_revenue, delivered_revenue,
    (sign(delivered_revenue) * sign(daily_revenue) * 0.0001 * (
        (abs(delivered_revenue) * 2000000 + abs(daily_revenue) * 100)::HUGEINT
        // nullif(abs(daily_revenue) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS revenue_realization_rate,
    (sign(repeated) * sign(daily_revenue) * 0.0001 * (
        (abs(repeated) * 2000000 + abs(daily_revenue) * 100)::HUGEINT
        // nullif(abs(daily_revenue) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS repeat_revenue_share,
    mean_gap::DECIMAL(12, 2) AS avg_days_to_repurchase
FROM days
