-- uses: order_versions
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT min(load_ts)::DATE AS first_day, max(load_ts)::DATE AS last_day FROM orders_raw)
),
states AS (
    SELECT report_date, order_status, order_amount
    FROM days
    LEFT JOIN order_versions ON loaded_at::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY loaded_at DESC) = 1
)
SELECT
    report_date,
    count(*) FILTER (order_status = 'placed') AS placed_orders,
    count(*) FILTER (order_status = 'shipped') AS shipped_orders,
    coalesce(sum(order_amount) FILTER (order_status IN ('placed', 'shipped')), 0) AS open_amount
FROM states
GROUP BY ALL
