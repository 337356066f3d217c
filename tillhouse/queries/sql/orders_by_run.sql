-- The staged orders that each run of a replay sees, each in its customer's sequence.
-- uses: stg_orders, replayed_runs
SELECT run, stg_orders.*,
    row_number() OVER purchases > 1 AS is_repeat,
    lag(order_date) OVER purchases AS previous_date
FROM stg_orders
JOIN replayed_runs ON loaded_at < sees_before
WINDOW purchases AS (
    PARTITION BY run, customer_id
    ORDER BY order_timestamp NULLS LAST, order_id NULLS LAST, loaded_at, order_hashdiff
)
