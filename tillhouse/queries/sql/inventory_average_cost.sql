-- uses: inventory_snapshot
WITH RECURSIVE kept AS (
    SELECT product_id, stock_quantity, unit_cost,
        row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS step
    FROM inventory_snapshot
    WHERE stock_quantity >= 0 AND unit_cost >= 0
),
carried AS (
    SELECT *, 0::BIGINT AS receipts, unit_cost::DOUBLE AS average_cost FROM kept WHERE step = 1
    UNION ALL
    SELECT
        now.*,
        receipts + (now.stock_quantity > was.stock_quantity)::INTEGER,
        CASE WHEN now.stock_quantity > was.stock_quantity
            THEN (
                was.stock_quantity * average_cost
                + (now.stock_quantity - was.stock_quantity) * now.unit_cost::DOUBLE
            ) / now.stock_quantity
            ELSE average_cost
        END
    FROM carried AS was
    JOIN kept AS now ON now.product_id = was.product_id AND now.step = was.step + 1
)
SELECT * EXCLUDE (step), stock_quantity * average_cost AS stock_value
FROM carried
QUALIFY step = max(step) OVER (PARTITION BY product_id)
