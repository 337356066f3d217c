-- uses: stg_customers, stg_orders, stg_inventory
WITH flags AS (
    SELECT 'stg_customers' AS relation, customer_id AS business_key, loaded_at,
        COLUMNS(['customer_id', 'customer_name', 'email', 'customer_created_at']) IS NULL
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'stg_orders' AS relation, order_id AS business_key, loaded_at, COLUMNS([
        'order_id', 'customer_id', 'order_timestamp', 'order_date', 'order_amount', 'order_status'
    ]) IS NULL
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_inventory' AS relation, product_id AS business_key, loaded_at,
        COLUMNS(['product_id', 'product_name', 'stock', 'updated_at']) IS NULL
    FROM stg_inventory
)
SELECT relation, column_name, business_key, loaded_at
FROM (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (relation, business_key, loaded_at))
    INTO NAME column_name VALUE is_null
)
WHERE is_null
