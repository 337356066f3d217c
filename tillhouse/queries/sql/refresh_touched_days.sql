-- uses: current_orders
SELECT
    order_date AS report_date,
    count(*) AS total_orders,
    coalesce(sum(order_amount), 0) AS daily_revenue,
    coalesce(sum(order_amount) FILTER (order_status = 'delivered'), 0) AS delivered_revenue
FROM current_orders
GROUP BY ALL
