-- uses: current_orders
SELECT
    grouping(order_month, order_status, payment_method)::INTEGER AS total_level,
    order_month, order_status, payment_method,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(order_amount), 0) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM current_orders)
GROUP BY CUBE (order_month, order_status, payment_method)
HAVING count(*) > 0
