-- uses: sat_order_details, hub_order
SELECT order_id, sat.* FROM sat_order_details AS sat JOIN hub_order USING (hash_order_id)
