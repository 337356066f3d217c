-- uses: stg_customers, stg_orders, stg_inventory
WITH good AS (
    SELECT 'customers' AS dataset,
        unnest(['customer_id', 'name', 'email', 'created_at']) AS json_key,
        unnest([count(customer_id), count(customer_name), count(email), count(customer_created_at)])
            AS good_rows
    FROM stg_customers
    UNION ALL
    SELECT 'orders',
        unnest(['order_id', 'customer_id', 'amount', 'status', 'order_time', 'payment_method']),
        unnest([count(order_id), count(customer_id), count(order_amount), count(order_status),
            count(order_timestamp), count(payment_method)])
    FROM stg_orders
    UNION ALL
    SELECT 'inventory',
        unnest(['product_id', 'product_name', 'stock', 'unit_cost', 'updated_at']),
        unnest([count(product_id), count(product_name), count(stock), count(unit_cost),
            count(updated_at)])
    FROM stg_inventory
)
SELECT
    dataset, json_key,
    count(load_ts) FILTER (json_type(doc, '$.' || json_key) IS NULL) AS missing_rows,
    count(*) FILTER (json_type(doc, '$.' || json_key) = 'NULL') AS null_rows,
    count(load_ts) - missing_rows - null_rows - good_rows AS failed_rows,
    good_rows
FROM good
LEFT JOIN landed_documents USING (dataset)
GROUP BY dataset, json_key, good_rows
