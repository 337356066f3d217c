-- uses: dim_customer
SELECT customer_id, translate(
    replace(customer_name, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS name
FROM dim_customer
WHERE is_current AND length(name) >= 5
