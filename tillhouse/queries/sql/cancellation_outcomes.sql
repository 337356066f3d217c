-- uses: order_versions
SELECT order_id, order_amount, payment_method,
    count(*) FILTER (order_status = 'cancelled') OVER (PARTITION BY order_id) > 0 AS cancelled
FROM order_versions
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY order_id)
    AND order_status = 'placed'
    AND loaded_at >= TIMESTAMP '2026-06-01'
