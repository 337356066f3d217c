-- uses: stg_customers, stg_orders
SELECT *
FROM (
    SELECT hash_customer_id, customer_id, loaded_at, 'customers' AS first_feed, source_file_name
    FROM stg_customers
    UNION ALL
    SELECT hash_customer_id, customer_id, loaded_at, 'orders', source_file_name FROM stg_orders
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY loaded_at, first_feed, source_file_name
) = 1
