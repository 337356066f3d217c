-- uses: stg_orders
SELECT order_id, customer_id, order_timestamp, order_date, order_amount, order_status,
    payment_method, loaded_at
FROM stg_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, source_file_name DESC, order_hashdiff DESC,
        order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
