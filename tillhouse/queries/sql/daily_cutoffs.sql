-- The look-back cutoff of a refresh at the end of each load date.
-- uses: stg_orders
SELECT load_date, (
    SELECT max(order_timestamp) - INTERVAL 48 HOUR FROM stg_orders WHERE loaded_at::DATE < load_date
) AS cutoff
FROM (SELECT DISTINCT loaded_at::DATE AS load_date FROM stg_orders)
