-- uses: stg_customers
SELECT hash_customer_id, customer_hashdiff, customer_name, email, customer_created_at,
    loaded_at, source_file_name
FROM (
    SELECT *
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, loaded_at
        ORDER BY source_file_name DESC, customer_hashdiff DESC, customer_name DESC NULLS LAST,
            email DESC NULLS LAST, customer_created_at DESC NULLS LAST
    ) = 1
)
QUALIFY customer_hashdiff IS DISTINCT FROM
    lag(customer_hashdiff) OVER (PARTITION BY customer_id ORDER BY loaded_at)
