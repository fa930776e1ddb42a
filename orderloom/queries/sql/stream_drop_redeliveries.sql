SELECT DISTINCT * EXCLUDE (update_id, delivery_no, received_at) FROM order_updates
