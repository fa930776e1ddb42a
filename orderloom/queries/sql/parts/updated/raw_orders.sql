SELECT * FROM feed_orders
UNION ALL
SELECT * EXCLUDE (update_id, delivery_no, received_at) FROM order_updates
