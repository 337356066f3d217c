-- uses: stg_customers, stg_orders, stg_inventory
SELECT 'customers' AS dataset, 'customer_id' AS key_name, customer_id AS business_key,
    customer_created_at AS event_time, loaded_at
FROM stg_customers
UNION ALL
SELECT 'orders', 'order_id', order_id, order_timestamp, loaded_at FROM stg_orders
UNION ALL
SELECT 'inventory', 'product_id', product_id, updated_at, loaded_at FROM stg_inventory
