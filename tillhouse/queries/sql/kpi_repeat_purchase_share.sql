-- uses: orders_by_run
SELECT
    report_date,
    (sign(repeated) * sign(booked) * 0.0001 * (
        (abs(repeated) * 2000000 + abs(booked) * 100)::HUGEINT
        // nullif(abs(booked) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS repeat_revenue_share,
    last_processed_at
FROM (
    SELECT
        order_date AS report_date,
        sum(if(is_repeat, order_amount, 0)) AS repeated,
        sum(order_amount) AS booked,
        max(order_timestamp) AS last_processed_at
    FROM orders_by_run
    WHERE run = 3
    GROUP BY ALL
)
