-- uses: stg_inventory
WITH per_load AS (
    SELECT *
    FROM stg_inventory
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, loaded_at
        ORDER BY updated_at DESC NULLS LAST, stock DESC NULLS LAST, unit_cost DESC NULLS LAST,
            product_name DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM per_load
    WINDOW loads AS (PARTITION BY product_id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1
        OR stock IS DISTINCT FROM lag(stock) OVER loads
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER loads
)
SELECT
    md5(product_id || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    * RENAME (stock AS stock_quantity, updated_at AS product_updated_at),
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to
FROM changes
