-- uses: updated/feed_products, silver
SELECT * REPLACE (order_revenue::DOUBLE AS order_revenue) FROM silver
