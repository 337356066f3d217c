-- uses: stg_orders
SELECT
    loaded_at::DATE AS load_date,
    failed_columns,
    CASE WHEN failed_columns = '' THEN 'published' ELSE 'quarantined' END AS destination,
    count(*) AS row_count,
    coalesce(sum(order_amount), 0) AS total_amount
FROM (
    SELECT *, concat_ws(
        ',',
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN order_amount IS NULL THEN 'order_amount' END,
        CASE WHEN order_date IS NULL THEN 'order_date' END,
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN coalesce(order_status, '') NOT IN ('placed', 'shipped', 'delivered', 'cancelled')
            THEN 'order_status' END,
        CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END
    ) AS failed_columns
    FROM stg_orders
)
GROUP BY ALL
