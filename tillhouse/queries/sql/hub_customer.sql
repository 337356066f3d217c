-- uses: stg_customers
SELECT hash_customer_id, customer_id, loaded_at, source_file_name
FROM stg_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file_name) = 1
