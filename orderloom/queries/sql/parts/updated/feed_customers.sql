SELECT * FROM main.feed_customers ANTI JOIN customer_updates USING (customer_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at) FROM customer_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
