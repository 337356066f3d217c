-- uses: inventory_snapshot
SELECT *,
    CASE
        WHEN (cumulative_value - stock_value) * 100 < 80 * sum(stock_value) OVER () THEN 'A'
        WHEN (cumulative_value - stock_value) * 100 < 95 * sum(stock_value) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        product_id,
        (unit_cost * stock_quantity)::DECIMAL(38, 2) AS stock_value,
        row_number() OVER by_value AS position,
        sum(stock_value) OVER by_value AS cumulative_value
    FROM inventory_snapshot
    WHERE valid_to IS NULL AND stock_quantity > 0 AND unit_cost > 0
    WINDOW by_value AS (ORDER BY stock_value DESC, product_id)
)
