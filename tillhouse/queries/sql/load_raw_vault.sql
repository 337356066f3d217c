-- uses: hub_customer, hub_order, link_order_customer, sat_customer_details, sat_order_details
-- uses: replayed_runs
WITH stored AS (
    SELECT 'hub_customer' AS relation, list(loaded_at) AS times FROM hub_customer
    UNION ALL SELECT 'hub_order', list(loaded_at) FROM hub_order
    UNION ALL SELECT 'link_order_customer', list(loaded_at) FROM link_order_customer
    UNION ALL SELECT 'sat_customer_details', list(loaded_at) FROM sat_customer_details
    UNION ALL SELECT 'sat_order_details', list(loaded_at) FROM sat_order_details
),
counted AS (
    SELECT run_number, relation,
        coalesce(len([t FOR t IN times IF t < sees_before]), 0) AS rows_stored
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS run_number FROM stored)
    JOIN replayed_runs ON run = least(run_number, 3)
)
SELECT run_number, relation,
    rows_stored - lag(rows_stored, 1, 0) OVER (PARTITION BY relation ORDER BY run_number)
        AS rows_appended,
    rows_stored
FROM counted
