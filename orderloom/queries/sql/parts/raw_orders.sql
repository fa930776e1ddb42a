SELECT * FROM feed_orders
