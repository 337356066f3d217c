-- uses: staged_events, sat_customer_details, sat_order_details, inventory_snapshot
WITH versions AS (
    SELECT *, loaded_at = min(loaded_at) OVER (PARTITION BY dataset, hash_key) AS is_first
    FROM (
        SELECT 'customers' AS dataset, hash_customer_id AS hash_key, loaded_at
        FROM sat_customer_details
        UNION ALL SELECT 'orders', hash_order_id, loaded_at FROM sat_order_details
        UNION ALL SELECT 'inventory', hash_product_id, loaded_at FROM inventory_snapshot
    )
),
landed AS (
    SELECT dataset, loaded_at, count(*) AS landed_rows, count(business_key) AS keyed_rows,
        count(DISTINCT business_key) AS keys
    FROM staged_events
    GROUP BY ALL
)
SELECT
    dataset, loaded_at, landed_rows,
    landed_rows - keyed_rows AS keyless_rows,
    keyed_rows - keys AS superseded_rows,
    count(*) FILTER (is_first) AS new_keys,
    count(*) FILTER (NOT is_first) AS changed_keys,
    keys - count(is_first) AS unchanged_keys
FROM landed
LEFT JOIN versions USING (dataset, loaded_at)
GROUP BY dataset, loaded_at, landed_rows, keyed_rows, keys
