-- uses: landed/feed_orders, landed/feed_customers, landed/feed_products, landed/feed_returns, customer_analytics
SELECT * REPLACE (customer_lifetime_value::DOUBLE AS customer_lifetime_value) FROM customer_analytics
