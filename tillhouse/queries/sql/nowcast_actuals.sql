-- uses: stg_orders
SELECT
    report_date,
    count(DISTINCT order_id) FILTER (loaded_at < TIMESTAMP '2026-06-01') AS known_orders,
    count(DISTINCT order_id) AS final_orders
FROM (SELECT DATE '2026-05-25' + unnest(range(7))::INTEGER AS report_date)
LEFT JOIN stg_orders ON order_date = report_date
GROUP BY ALL
