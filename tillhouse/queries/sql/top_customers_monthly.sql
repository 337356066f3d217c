-- uses: current_orders, dim_customer
WITH spend AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, customer_id,
        count(*) AS orders, sum(order_amount) AS revenue
    FROM current_orders
    WHERE order_status = 'delivered'
        AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_amount IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, customer_id) AS place,
        sum(revenue) OVER (PARTITION BY order_month) AS whole
    FROM spend
)
SELECT
    order_month, place::INTEGER AS position, customer_id, customer_name, orders, revenue,
    (sign(revenue) * sign(whole) * 0.0001 * (
        (abs(revenue) * 2000000 + abs(whole) * 100)::HUGEINT
        // nullif(abs(whole) * 200, 0)::HUGEINT
    ))::DECIMAL(25, 4) AS revenue_share
FROM ranked
LEFT JOIN (SELECT * FROM dim_customer WHERE is_current) USING (customer_id)
WHERE place <= 10
