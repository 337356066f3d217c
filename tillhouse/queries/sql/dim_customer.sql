-- uses: hub_customer, sat_customer_details
SELECT
    md5(customer_id || '|' || strftime(sat.loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS customer_sk,
    customer_id, customer_name, email, customer_created_at,
    sat.loaded_at AS valid_from,
    strftime(
        lead(sat.loaded_at, 1, TIMESTAMP '9999-12-31 23:59:59') OVER versions,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS valid_to,
    lead(sat.loaded_at) OVER versions IS NULL AS is_current
FROM sat_customer_details AS sat
JOIN hub_customer USING (hash_customer_id)
WINDOW versions AS (PARTITION BY customer_id ORDER BY sat.loaded_at)
