-- Each date keeps the rows that the last run to aggregate it took in.
-- uses: inventory_snapshot, replayed_runs
WITH seen AS (
    SELECT *, product_updated_at::DATE AS report_date
    FROM inventory_snapshot
    JOIN replayed_runs ON valid_from < sees_before AND (valid_to < sees_before) IS NOT TRUE
),
first_mark AS (SELECT max(product_updated_at) AS mark FROM seen WHERE run = 1),
two_runs AS (
    SELECT * FROM seen WHERE run = 1
    UNION ALL
    SELECT seen.* FROM seen
    JOIN first_mark ON run = 2 AND (mark IS NULL OR product_updated_at >= mark - INTERVAL 48 HOUR)
),
after_two AS (
    SELECT * FROM two_runs QUALIFY run = max(run) OVER (PARTITION BY report_date)
),
second_mark AS (SELECT max(product_updated_at) AS mark FROM after_two),
three_runs AS (
    SELECT * FROM after_two
    UNION ALL
    SELECT seen.* FROM seen
    JOIN second_mark ON run = 3 AND (mark IS NULL OR product_updated_at >= mark - INTERVAL 48 HOUR)
),
after_three AS (
    SELECT * FROM three_runs QUALIFY run = max(run) OVER (PARTITION BY report_date)
)
SELECT
    report_date,
    count(*) AS total_unique_products,
    sum(stock_quantity)::BIGINT AS total_items_in_stock,
    sum(unit_cost * stock_quantity) AS total_inventory_value,
    max(product_updated_at) AS last_inventory_update
FROM after_three
GROUP BY ALL
