-- Each date keeps the rows that the last run to aggregate it took in.
-- uses: orders_by_run
WITH seen AS (
    SELECT *, order_date AS report_date FROM orders_by_run
),
first_mark AS (SELECT max(order_timestamp) AS mark FROM seen WHERE run = 1),
two_runs AS (
    SELECT * FROM seen WHERE run = 1
    UNION ALL
    SELECT seen.* FROM seen
    JOIN first_mark ON run = 2 AND (mark IS NULL OR order_timestamp >= mark - INTERVAL 48 HOUR)
),
after_two AS (
    SELECT * FROM two_runs QUALIFY run = max(run) OVER (PARTITION BY report_date)
),
second_mark AS (SELECT max(order_timestamp) AS mark FROM after_two),
three_runs AS (
    SELECT * FROM after_two
    UNION ALL
    SELECT seen.* FROM seen
    JOIN second_mark ON run = 3 AND (mark IS NULL OR order_timestamp >= mark - INTERVAL 48 HOUR)
),
after_three AS (
    SELECT * FROM three_runs QUALIFY run = max(run) OVER (PARTITION BY report_date)
)
SELECT
    report_date,
    count(DISTINCT order_id) AS total_orders,
    sum(order_amount) AS daily_revenue,
    sum(if(order_status = 'delivered', order_amount, 0)) AS delivered_revenue,
    max(order_timestamp) AS last_order_processed_at
FROM after_three
GROUP BY ALL
