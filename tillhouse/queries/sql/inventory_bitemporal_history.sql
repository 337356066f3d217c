-- Lays out each product's whole timeline after every one of its loads.
-- uses: stg_inventory
WITH counts AS (
    SELECT * FROM stg_inventory WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
),
believed AS (
    SELECT product_id, known_from, updated_at AS effective_from, stock AS stock_quantity, unit_cost
    FROM (SELECT DISTINCT product_id, loaded_at AS known_from FROM counts)
    JOIN counts USING (product_id)
    WHERE loaded_at <= known_from
    QUALIFY row_number() OVER (
        PARTITION BY product_id, known_from, updated_at
        ORDER BY loaded_at DESC, stock DESC NULLS LAST, unit_cost DESC NULLS LAST
    ) = 1
),
periods AS (
    SELECT *, lead(effective_from) OVER (
        PARTITION BY product_id, known_from ORDER BY effective_from
    ) AS effective_to
    FROM believed
),
changes AS (
    SELECT *
    FROM periods
    WINDOW loads AS (PARTITION BY product_id, effective_from ORDER BY known_from)
    QUALIFY row_number() OVER loads = 1
        OR effective_to IS DISTINCT FROM lag(effective_to) OVER loads
        OR stock_quantity IS DISTINCT FROM lag(stock_quantity) OVER loads
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER loads
)
SELECT
    product_id, effective_from, effective_to, known_from,
    lead(known_from) OVER (PARTITION BY product_id, effective_from ORDER BY known_from) AS known_to,
    stock_quantity, unit_cost
FROM changes
