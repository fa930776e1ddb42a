-- uses: updated/feed_returns, silver
SELECT * REPLACE (order_revenue::DOUBLE AS order_revenue) FROM silver
