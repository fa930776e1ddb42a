-- uses: dated
SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (
    SELECT customer_id,
           order_revenue,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month_start)::INTEGER AS months_since
    FROM dated
)
