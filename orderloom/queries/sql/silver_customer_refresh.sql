-- uses: updated/feed_customers, silver
SELECT * REPLACE (order_revenue::DOUBLE AS order_revenue) FROM silver
