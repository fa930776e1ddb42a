-- uses: daily_sales
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM daily_sales
