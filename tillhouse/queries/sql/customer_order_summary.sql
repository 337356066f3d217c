-- uses: dim_customer, linked_orders
SELECT
    customer_id, customer_name, email, versions,
    count(order_id) AS orders,
    coalesce(sum(order_amount), 0) AS booked_amount,
    coalesce(sum(order_amount) FILTER (order_status = 'delivered'), 0) AS delivered_amount,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions FROM dim_customer)
LEFT JOIN linked_orders ON hash_customer_id = md5(customer_id)
WHERE is_current
GROUP BY ALL
