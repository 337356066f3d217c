-- uses: link_order_customer, hub_customer
SELECT hash_order_customer_id, hash_order_id, hash_customer_id,
    if(hub.loaded_at IS NULL, 'missing', 'late') AS problem,
    link.loaded_at AS link_loaded_at, hub.loaded_at AS hub_loaded_at
FROM link_order_customer AS link
LEFT JOIN hub_customer AS hub USING (hash_customer_id)
WHERE hub.loaded_at IS NULL OR hub.loaded_at > link.loaded_at
