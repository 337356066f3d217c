-- uses: current_orders
SELECT
    customer_id,
    (DATE '2026-07-01' - max(order_date))::INTEGER AS recency_days,
    count(*) AS frequency,
    sum(order_amount) AS monetary
FROM current_orders
WHERE customer_id IS NOT NULL AND order_date < DATE '2026-07-01' AND order_amount > 0
GROUP BY ALL
