-- uses: inventory_snapshot
SELECT
    product_updated_at::DATE AS report_date,
    count(*) AS total_unique_products,
    sum(stock_quantity)::BIGINT AS total_items_in_stock,
    sum(unit_cost * stock_quantity) AS total_inventory_value,
    max(product_updated_at) AS last_inventory_update
FROM inventory_snapshot
WHERE valid_to IS NULL
GROUP BY ALL
