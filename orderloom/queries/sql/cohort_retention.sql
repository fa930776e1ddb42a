-- uses: cohort_orders
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS buyers, cohort_size, buyers / cohort_size AS retention
FROM cohort_orders
GROUP BY cohort_month, months_since, cohort_size
