-- uses: cohort_orders
SELECT cohort_month,
       months_since,
       cohort_size,
       sum(coalesce(order_revenue, 0))::DOUBLE AS revenue,
       (sum(sum(coalesce(order_revenue, 0))) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE
           AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM cohort_orders
GROUP BY cohort_month, months_since, cohort_size
