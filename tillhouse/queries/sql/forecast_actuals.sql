-- uses: stg_orders
SELECT report_date, count(order_date) AS actual_rows,
    coalesce(sum(order_amount), 0) AS actual_revenue
FROM (SELECT DATE '2026-06-01' + unnest(range(14))::INTEGER AS report_date)
LEFT JOIN stg_orders ON order_date = report_date
GROUP BY ALL
