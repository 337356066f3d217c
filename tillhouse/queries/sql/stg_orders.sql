-- uses: landed_documents
SELECT
    md5(coalesce(order_id, '<null>')) AS hash_order_id,
    md5(coalesce(customer_id, '<null>')) AS hash_customer_id,
    md5(coalesce(order_id, '<null>') || '|' || coalesce(customer_id, '<null>'))
        AS hash_order_customer_id,
    md5(
        coalesce(order_status, '<null>') || '|' || coalesce(order_amount::VARCHAR, '<null>')
        || '|' || coalesce(payment_method, '<null>')
    ) AS order_hashdiff,
    order_id, customer_id, order_timestamp, order_timestamp::DATE AS order_date,
    order_amount, order_status, payment_method, source_file_name, loaded_at
FROM (
    SELECT
        doc ->> '$.order_id' AS order_id,
        doc ->> '$.customer_id' AS customer_id,
        CASE WHEN regexp_full_match(doc ->> '$.order_time',
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try(regexp_replace(doc ->> '$.order_time', '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP)
        END AS order_timestamp,
        CASE WHEN regexp_full_match(doc ->> '$.amount', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(doc ->> '$.amount' AS DECIMAL(10, 2))
        END AS order_amount,
        doc ->> '$.status' AS order_status,
        doc ->> '$.payment_method' AS payment_method,
        file_name AS source_file_name,
        load_ts AS loaded_at
    FROM landed_documents
    WHERE dataset = 'orders'
)
