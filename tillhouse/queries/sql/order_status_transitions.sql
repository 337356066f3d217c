-- uses: order_versions
WITH stays AS (
    SELECT *
    FROM order_versions
    WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY loaded_at)
),
moves AS (
    SELECT order_id, lag(order_status) OVER in_order AS from_status, order_status AS to_status,
        (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER in_order)) / 3.6e9 AS hours
    FROM stays
    WINDOW in_order AS (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
