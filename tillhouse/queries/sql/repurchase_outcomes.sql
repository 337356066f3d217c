-- uses: stg_orders
SELECT
    customer_id,
    count(DISTINCT order_id) FILTER (loaded_at < TIMESTAMP '2026-06-01') AS known_orders,
    count(*) FILTER (
        loaded_at >= TIMESTAMP '2026-06-01'
        AND order_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
    ) > 0 AS repurchased
FROM stg_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(loaded_at) < TIMESTAMP '2026-06-01'
