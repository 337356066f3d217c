-- uses: stg_orders
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS row_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT loaded_at) AS loads,
    coalesce(sum(order_amount), 0) AS total_amount,
    max(loaded_at) AS last_loaded_at
FROM stg_orders
GROUP BY ALL
