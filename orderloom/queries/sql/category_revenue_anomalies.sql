-- uses: daily_sales
WITH days AS (SELECT * FROM daily_sales WHERE order_date IS NOT NULL AND total_revenue IS NOT NULL)
SELECT d.order_date,
       d.category,
       d.total_revenue::DOUBLE AS total_revenue,
       count(b.order_date)::INTEGER AS baseline_days,
       sum(b.total_revenue)::DOUBLE / count(b.order_date) AS baseline_mean,
       CASE WHEN baseline_days >= 7 AND count(DISTINCT b.total_revenue) > 1
            THEN (d.total_revenue - baseline_mean) / stddev_samp(b.total_revenue) END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM days d
LEFT JOIN days b ON d.category IS NOT DISTINCT FROM b.category AND d.order_date - b.order_date BETWEEN 1 AND 28
GROUP BY d.order_date, d.category, d.total_revenue
