-- uses: order_versions
SELECT
    order_id,
    min(loaded_at) FILTER (order_status = 'placed') AS placed_at,
    min(loaded_at) FILTER (order_status = 'shipped') AS shipped_at,
    min(loaded_at) FILTER (order_status = 'delivered') AS delivered_at,
    min(loaded_at) FILTER (order_status = 'cancelled') AS cancelled_at,
    count(*) AS versions,
    last(order_status ORDER BY loaded_at) AS current_status,
    (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_deliver
FROM order_versions
GROUP BY order_id
