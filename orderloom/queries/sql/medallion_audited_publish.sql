-- uses: clean/feed_orders, clean/feed_customers, clean/feed_products, clean/feed_returns
-- uses: daily_sales, customer_analytics, product_performance
WITH sizes AS (SELECT (SELECT count(*) FROM feed_orders) AS clean_rows, (SELECT count(*) FROM silver) AS silver_rows),
published (name, stored, revenue) AS (
    SELECT 'silver_enriched_orders', count(*), sum(order_revenue)::DOUBLE FROM silver
    UNION ALL SELECT 'gold_daily_sales', count(*), sum(total_revenue) FROM daily_sales
    UNION ALL SELECT 'gold_customer_analytics', count(*), sum(customer_lifetime_value) FROM customer_analytics
    UNION ALL SELECT 'gold_product_performance', count(*), sum(product_revenue) FROM product_performance
)
SELECT 'bronze_' || feed AS table_name, count(line_no) AS rows_read, count(line_no) AS rows_written,
       count(reason) AS corrupt_records_caught, NULL::DOUBLE AS revenue_total, 'Success' AS status
FROM feed_columns LEFT JOIN csv_records USING (feed)
GROUP BY feed
UNION ALL
SELECT name, if(name LIKE 'silver%', clean_rows, silver_rows), stored, 0, revenue, NULL FROM published, sizes
