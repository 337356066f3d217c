-- uses: stg_orders
SELECT hash_order_id, order_id, loaded_at, source_file_name
FROM stg_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, source_file_name) = 1
