-- uses: stg_orders
SELECT
    report_date, load_date,
    (row_number() OVER (PARTITION BY report_date ORDER BY load_date))::INTEGER AS revision,
    count(*) FILTER (loaded_at::DATE = load_date) AS rows_added,
    coalesce(sum(order_amount) FILTER (loaded_at::DATE = load_date), 0) AS revenue_added,
    count(DISTINCT order_id) AS known_orders,
    coalesce(sum(order_amount), 0) AS known_revenue
FROM (SELECT DISTINCT order_date AS report_date, loaded_at::DATE AS load_date FROM stg_orders)
JOIN stg_orders ON order_date = report_date AND loaded_at::DATE <= load_date
GROUP BY report_date, load_date
