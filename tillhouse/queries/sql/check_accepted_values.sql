-- uses: stg_orders
SELECT order_status, count(*) AS occurrences, count(DISTINCT order_id) AS orders,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM stg_orders
WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled')
GROUP BY ALL
