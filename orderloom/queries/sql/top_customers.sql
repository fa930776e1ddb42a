-- uses: customer_analytics
SELECT * REPLACE (customer_lifetime_value::DOUBLE AS customer_lifetime_value)
FROM customer_analytics
ORDER BY purchase_rank, customer_id, name, segment
LIMIT 5
