-- uses: daily_cutoffs
SELECT
    load_date, cutoff,
    count(*) AS rows_loaded,
    count(*) FILTER (order_timestamp < cutoff) AS rows_missed,
    coalesce(sum(order_amount) FILTER (order_timestamp < cutoff), 0) AS amount_missed,
    count(*) FILTER (order_timestamp IS NULL) AS rows_undated
FROM stg_orders
JOIN daily_cutoffs ON loaded_at::DATE = load_date
GROUP BY ALL
