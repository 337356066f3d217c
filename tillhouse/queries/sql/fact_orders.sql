-- uses: linked_orders, dim_customer
SELECT linked_orders.*, customer_sk, email
FROM linked_orders
LEFT JOIN dim_customer
    ON hash_customer_id = md5(customer_id)
    AND valid_from <= linked_at AND linked_at < valid_to::TIMESTAMP
