-- uses: silver
SELECT geo_level, country, state, city,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyers, sum(order_revenue)::DOUBLE AS revenue
FROM (
    SELECT 'city' AS geo_level, country, state, city, customer_id, order_revenue FROM silver
    UNION ALL SELECT 'state', country, state, NULL, customer_id, order_revenue FROM silver
    UNION ALL SELECT 'country', country, NULL, NULL, customer_id, order_revenue FROM silver
    UNION ALL SELECT 'total', NULL, NULL, NULL, customer_id, order_revenue FROM silver
)
GROUP BY ALL
