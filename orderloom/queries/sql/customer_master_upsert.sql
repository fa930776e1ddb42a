WITH listed AS (
    SELECT * FROM feed_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY name, email, city, state, country, signup_date, segment
    ) = 1
), edited AS (
    SELECT * EXCLUDE (change_id, changed_at), changed_at FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM listed) THEN 'updated' ELSE 'inserted' END AS outcome
FROM edited
WHERE customer_id IS NOT NULL
UNION ALL
SELECT *, NULL, 'kept' FROM listed ANTI JOIN edited USING (customer_id) WHERE customer_id IS NOT NULL
