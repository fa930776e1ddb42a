SELECT * FROM main.feed_returns
UNION ALL
SELECT * EXCLUDE (update_id, delivery_no, received_at) FROM return_updates
