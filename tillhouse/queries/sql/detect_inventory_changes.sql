-- uses: stg_inventory
WITH latest AS (
    SELECT *, loaded_at >= TIMESTAMP '2026-06-16' AS is_new
    FROM stg_inventory
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, is_new
        ORDER BY loaded_at DESC, updated_at DESC NULLS LAST, stock DESC NULLS LAST,
            unit_cost DESC NULLS LAST
    ) = 1
)
SELECT
    product_id,
    CASE
        WHEN was.loaded_at IS NULL THEN 'new'
        WHEN now.loaded_at IS NULL THEN 'absent'
        WHEN was.stock IS DISTINCT FROM now.stock THEN 'changed'
        WHEN was.unit_cost IS DISTINCT FROM now.unit_cost THEN 'changed'
        ELSE 'unchanged'
    END AS change_type,
    was.stock AS old_stock, now.stock AS new_stock,
    was.unit_cost AS old_unit_cost, now.unit_cost AS new_unit_cost
FROM (SELECT * FROM latest WHERE NOT is_new) AS was
FULL JOIN (SELECT * FROM latest WHERE is_new) AS now USING (product_id)
