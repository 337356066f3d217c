-- uses: stg_orders
SELECT
    customer_id,
    row_number() OVER purchases AS customer_order_seq,
    order_id, order_timestamp, loaded_at,
    lag(order_timestamp) OVER purchases AS previous_order_timestamp,
    (order_date - lag(order_date) OVER purchases)::INTEGER AS days_since_previous
FROM stg_orders
WINDOW purchases AS (
    PARTITION BY customer_id ORDER BY order_timestamp NULLS LAST, order_id NULLS LAST, loaded_at
)
