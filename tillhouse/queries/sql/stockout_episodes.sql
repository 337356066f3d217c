-- uses: inventory_snapshot
WITH counted AS (
    SELECT *,
        count(*) FILTER (stock_quantity > 0) OVER (PARTITION BY product_id ORDER BY valid_from)
            AS stocked_so_far
    FROM inventory_snapshot
),
episodes AS (
    SELECT product_id, stocked_so_far + 1 AS stocked_so_far, min(valid_from) AS started_at,
        count(*) AS versions
    FROM counted
    WHERE stock_quantity <= 0
    GROUP BY ALL
)
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY started_at))::INTEGER AS episode_number,
    started_at, valid_from AS ended_at, stock_quantity AS restocked_to, versions
FROM episodes
LEFT JOIN (SELECT * FROM counted WHERE stock_quantity > 0) USING (product_id, stocked_so_far)
