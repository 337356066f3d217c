-- Every daily run is played through, once with each kind of cutoff.
-- uses: daily_cutoffs
WITH written AS (
    SELECT
        load_date, order_date,
        count(*) AS full_rows,
        coalesce(sum(order_amount), 0) AS full_revenue,
        count(*) FILTER (in_exact) AS exact_rows,
        sum(order_amount) FILTER (in_exact) AS exact_revenue,
        count(*) FILTER (in_day) AS day_rows,
        sum(order_amount) FILTER (in_day) AS day_revenue
    FROM (
        SELECT *,
            cutoff IS NULL OR order_timestamp >= cutoff AS in_exact,
            cutoff IS NULL OR order_date >= cutoff::DATE AS in_day
        FROM stg_orders
        JOIN daily_cutoffs ON loaded_at::DATE <= load_date
        WHERE order_date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    order_date AS report_date,
    last(full_rows ORDER BY load_date) AS full_rows,
    last(full_revenue ORDER BY load_date) AS full_revenue,
    coalesce(last(exact_rows ORDER BY load_date) FILTER (exact_rows > 0), 0) AS exact_rows,
    coalesce(last(exact_revenue ORDER BY load_date) FILTER (exact_rows > 0), 0) AS exact_revenue,
    coalesce(last(day_rows ORDER BY load_date) FILTER (day_rows > 0), 0) AS whole_day_rows,
    coalesce(last(day_revenue ORDER BY load_date) FILTER (day_rows > 0), 0) AS whole_day_revenue
FROM written
GROUP BY ALL
