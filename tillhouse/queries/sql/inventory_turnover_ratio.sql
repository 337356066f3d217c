-- uses: inventory_snapshot
WITH steps AS (
    SELECT
        product_id, stock_quantity,
        coalesce(stock_quantity - lag(stock_quantity) OVER versions, 0) AS change,
        epoch_us(coalesce(lead(valid_from) OVER versions, (SELECT max(load_ts) FROM inventory_raw)))
            - epoch_us(valid_from) AS held
    FROM inventory_snapshot
    WHERE stock_quantity >= 0
    WINDOW versions AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT
    product_id,
    sum(greatest(change, 0))::BIGINT AS units_in,
    sum(greatest(-change, 0))::BIGINT AS units_out,
    sum(stock_quantity::HUGEINT * held) / nullif(sum(held), 0) AS avg_stock,
    units_out / nullif(avg_stock, 0) AS turnover_ratio
FROM steps
GROUP BY product_id
