-- uses: dated
SELECT *,
       lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date,
       (order_date - prev_order_date)::INTEGER AS days_between_orders
FROM (SELECT DISTINCT customer_id, order_id, order_date FROM dated)
