-- uses: landed/feed_orders, landed/feed_customers, landed/feed_products, landed/feed_returns
-- uses: daily_sales, customer_analytics, product_performance
SELECT 'bronze_' || feed AS table_name, count(line_no) AS row_count, NULL::DOUBLE AS revenue_total
FROM feed_columns LEFT JOIN csv_records USING (feed)
GROUP BY feed
UNION ALL SELECT 'silver_enriched_orders', count(*), sum(order_revenue) FROM silver
UNION ALL SELECT 'gold_daily_sales', count(*), sum(total_revenue) FROM daily_sales
UNION ALL SELECT 'gold_customer_analytics', count(*), sum(customer_lifetime_value) FROM customer_analytics
UNION ALL SELECT 'gold_product_performance', count(*), sum(product_revenue) FROM product_performance
