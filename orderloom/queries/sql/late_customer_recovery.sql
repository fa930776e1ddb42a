-- uses: cleansed
SELECT order_id,
       customer_id,
       order_date,
       count(change_id) > 0 AS released,
       min(changed_at)::DATE AS known_since,
       (known_since - order_date)::INTEGER AS days_waited
FROM cleansed ANTI JOIN feed_customers USING (customer_id) LEFT JOIN customer_updates USING (customer_id)
GROUP BY order_id, customer_id, order_date
