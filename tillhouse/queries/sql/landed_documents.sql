-- The three landing tables together. doc is raw_data where that is a JSON object.
SELECT *,
    CASE WHEN json_valid(raw_data) AND regexp_matches(raw_data, '^\s*\{') THEN raw_data END AS doc
FROM (
    SELECT 'customers' AS dataset, file_name, raw_data, load_ts FROM customers_raw
    UNION ALL
    SELECT 'orders', file_name, raw_data, load_ts FROM orders_raw
    UNION ALL
    SELECT 'inventory', file_name, raw_data, load_ts FROM inventory_raw
)
