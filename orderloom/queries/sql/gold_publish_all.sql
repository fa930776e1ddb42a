-- uses: daily_sales, customer_analytics, product_performance, abc, tiers
SELECT 'gold_daily_sales' AS report, count(*) AS row_count FROM daily_sales
UNION ALL SELECT 'gold_customer_analytics', count(*) FROM customer_analytics
UNION ALL SELECT 'gold_product_performance', count(*) FROM product_performance
UNION ALL SELECT 'cohort_calendar_matrix', count(*)
          FROM (SELECT DISTINCT date_trunc('month', min(order_date)) FROM silver GROUP BY customer_id)
UNION ALL SELECT 'rolling_revenue', count(*) FROM (SELECT DISTINCT order_date FROM silver)
UNION ALL SELECT 'abc_products', count(*) FROM abc
UNION ALL SELECT 'loyalty_tiers', count(*) FROM tiers
UNION ALL SELECT 'order_funnel', 1
UNION ALL SELECT 'payment_mix', count(*) FROM (SELECT DISTINCT payment_method FROM silver)
