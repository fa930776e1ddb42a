-- uses: dated
WITH days AS (
    SELECT order_date, sum(order_revenue) AS revenue, row_number() OVER (ORDER BY order_date) AS n
    FROM dated
    GROUP BY order_date
)
SELECT d.order_date,
       any_value(d.revenue)::DOUBLE AS daily_revenue,
       round(sum(e.revenue), 2)::DOUBLE AS rolling_7_days_rev,
       min(e.order_date) AS first_day
FROM days d JOIN days e ON d.n - e.n BETWEEN 0 AND 6
GROUP BY d.order_date
