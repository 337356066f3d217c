-- uses: stg_orders
SELECT hash_order_customer_id, hash_order_id, hash_customer_id, loaded_at, source_file_name
FROM stg_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hash_order_customer_id ORDER BY loaded_at, source_file_name, hash_order_id
) = 1
