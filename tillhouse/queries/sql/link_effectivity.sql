-- uses: stg_orders
WITH per_load AS (
    SELECT order_id, customer_id, loaded_at
    FROM stg_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at ORDER BY source_file_name DESC, customer_id DESC
    ) = 1
),
starts AS (
    SELECT * FROM per_load
    QUALIFY customer_id IS DISTINCT FROM
        lag(customer_id) OVER (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, customer_id, loaded_at AS effective_from,
    lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS effective_to,
    effective_to IS NULL AS is_current
FROM starts
