SELECT customer_id,
       min(day) AS first_order_date,
       max(day) AS last_order_date,
       (max(max(day)) OVER () - max(day))::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order >= 90 THEN 'At Risk' ELSE 'Active' END AS churn_signal
FROM (
    SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS day
    FROM feed_orders
)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id
