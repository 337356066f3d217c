-- uses: stg_customers, stg_orders, stg_inventory, sat_customer_details, sat_order_details
-- uses: dim_customer, mart_daily_revenue, mart_inventory_turnover
WITH null_counts AS (
    SELECT 'stg_customers' AS relation, count(*) - count(COLUMNS(* EXCLUDE (customer_hashdiff)))
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'stg_orders' AS relation, count(*) - count(COLUMNS(
        * EXCLUDE (hash_customer_id, hash_order_customer_id, order_hashdiff, payment_method)
    ))
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_inventory' AS relation, count(*) - count(COLUMNS(* EXCLUDE (unit_cost)))
    FROM stg_inventory
    UNION ALL BY NAME
    SELECT 'sat_customer_details' AS relation, count(*) - count(COLUMNS('hash|loaded_at'))
    FROM sat_customer_details
    UNION ALL BY NAME
    SELECT 'sat_order_details' AS relation, count(*) - count(COLUMNS('hash|loaded_at|amount'))
    FROM sat_order_details
    UNION ALL BY NAME
    SELECT 'dim_customer' AS relation, count(*) - count(COLUMNS('customer_id|is_current'))
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'mart_daily_revenue' AS relation,
        count(*) - count(COLUMNS('report_date|total_orders|daily_revenue'))
    FROM mart_daily_revenue
    UNION ALL BY NAME
    SELECT 'mart_inventory_turnover' AS relation,
        count(*) - count(COLUMNS('report_date|total_items_in_stock'))
    FROM mart_inventory_turnover
),
results AS (
    SELECT relation, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'stg_customers', 'hash_customer_id', 'unique', count(hash_customer_id)
    FROM (SELECT hash_customer_id FROM stg_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_customers', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM stg_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'hash_order_id', 'unique', count(hash_order_id)
    FROM (SELECT hash_order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'unique', count(order_id)
    FROM (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_inventory', 'hash_product_id', 'unique', count(hash_product_id)
    FROM (SELECT hash_product_id FROM stg_inventory GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_inventory', 'product_id', 'unique', count(product_id)
    FROM (SELECT product_id FROM stg_inventory GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_daily_revenue', 'report_date', 'unique', count(report_date)
    FROM (SELECT report_date FROM mart_daily_revenue GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_inventory_turnover', 'report_date', 'unique', count(report_date)
    FROM (SELECT report_date FROM mart_inventory_turnover GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'order_status', 'accepted_values', count(DISTINCT order_status)
    FROM stg_orders
    WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled')
    UNION ALL
    SELECT 'dim_customer', 'is_current', 'accepted_values', count(DISTINCT is_current)
    FROM dim_customer
    WHERE is_current NOT IN (true, false)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
