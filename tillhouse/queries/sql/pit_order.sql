-- uses: order_versions
WITH closes AS (
    SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) + INTERVAL 1 MONTH
        AS snapshot_at
    FROM (
        SELECT date_trunc('month', min(load_ts)) AS first_month,
            date_trunc('month', max(load_ts)) AS last_month
        FROM orders_raw
    )
)
SELECT order_id, snapshot_at, loaded_at AS version_loaded_at, order_status, order_amount
FROM order_versions
JOIN closes ON loaded_at < snapshot_at
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id, snapshot_at)
