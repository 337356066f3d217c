-- uses: inventory_snapshot
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT min(load_ts)::DATE AS first_day, max(load_ts)::DATE AS last_day FROM inventory_raw)
),
states AS (
    SELECT *
    FROM days
    LEFT JOIN inventory_snapshot ON valid_from::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, product_id ORDER BY valid_from DESC) = 1
)
SELECT
    report_date,
    count(product_id) AS products,
    count(*) FILTER (stock_quantity <= 0) AS out_of_stock,
    coalesce(sum(stock_quantity), 0)::BIGINT AS units,
    coalesce(sum(unit_cost * stock_quantity), 0) AS inventory_value
FROM states
GROUP BY ALL
