-- Each order's latest version, with its latest link.
-- uses: order_versions, link_order_customer
SELECT order_id, order_date, order_amount, order_status, payment_method, hash_customer_id,
    link.loaded_at AS linked_at
FROM (
    SELECT * FROM order_versions QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
)
LEFT JOIN (
    SELECT * FROM link_order_customer
    QUALIFY row_number() OVER (
        PARTITION BY hash_order_id ORDER BY loaded_at DESC, hash_customer_id DESC
    ) = 1
) AS link USING (hash_order_id)
