-- uses: inventory_snapshot
SELECT product_id, stock_quantity, product_id IN (
    SELECT product_id FROM inventory_snapshot
    WHERE stock_quantity <= 0 AND valid_from::DATE BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
) AS ran_out
FROM inventory_snapshot
WHERE stock_quantity > 0
    AND valid_from < TIMESTAMP '2026-06-01'
    AND (valid_to < TIMESTAMP '2026-06-01') IS NOT TRUE
