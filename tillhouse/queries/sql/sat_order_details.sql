-- uses: stg_orders
SELECT hash_order_id, order_hashdiff, order_date, order_amount, order_status, payment_method,
    loaded_at, source_file_name
FROM (
    SELECT *
    FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at
        ORDER BY source_file_name DESC, order_hashdiff DESC, order_date DESC NULLS LAST,
            order_amount DESC NULLS LAST, order_status DESC NULLS LAST,
            payment_method DESC NULLS LAST
    ) = 1
)
QUALIFY order_hashdiff IS DISTINCT FROM
    lag(order_hashdiff) OVER (PARTITION BY order_id ORDER BY loaded_at)
