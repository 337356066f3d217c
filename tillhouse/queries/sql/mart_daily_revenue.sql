-- uses: stg_orders
SELECT
    order_date AS report_date,
    count(DISTINCT order_id) AS total_orders,
    sum(order_amount) AS daily_revenue,
    sum(if(order_status = 'delivered', order_amount, 0)) AS delivered_revenue,
    max(order_timestamp) AS last_order_processed_at
FROM stg_orders
GROUP BY ALL
