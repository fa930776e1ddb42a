-- uses: customer_analytics, tiers
WITH stored (table_name, customer_id, personal, amount) AS (
    SELECT 'silver_enriched_orders', customer_id, [name, email, city, state, signup_date], order_revenue FROM silver
    UNION ALL SELECT 'bronze_customers', customer_id, [name, email, city, state, signup_date], NULL FROM feed_customers
    UNION ALL SELECT 'bronze_customer_updates', customer_id, [name, email, city, state, signup_date], NULL
    FROM customer_updates
    UNION ALL SELECT 'gold_customer_analytics', customer_id, [name], customer_lifetime_value::DECIMAL(38, 8)
    FROM customer_analytics
    UNION ALL SELECT 'loyalty_tiers', customer_id, [name], clv FROM tiers
)
SELECT table_name, customer_id, requested_at, count(*) AS row_count,
       if(requested_at IS NULL, sum(list_count(personal)), 0)::BIGINT AS personal_values, sum(amount)::DOUBLE AS revenue
FROM stored
LEFT JOIN (SELECT customer_id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY ALL) USING (customer_id)
GROUP BY table_name, customer_id, requested_at
