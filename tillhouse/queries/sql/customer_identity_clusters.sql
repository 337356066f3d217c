-- uses: stg_customers
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM stg_customers
    WHERE customer_id IS NOT NULL
),
edges AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM uses AS a
    JOIN uses AS b USING (address)
    WHERE contains(address, '@') AND NOT ends_with(address, '.invalid')
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM uses
    UNION
    SELECT customer_id, b FROM reachable JOIN edges ON other = a
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reachable
GROUP BY ALL
