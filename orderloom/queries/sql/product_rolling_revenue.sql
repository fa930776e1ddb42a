-- uses: dated
WITH days AS (SELECT product_id, order_date, sum(order_revenue) AS revenue FROM dated GROUP BY ALL)
SELECT d.product_id,
       d.order_date,
       any_value(d.revenue)::DOUBLE AS daily_revenue,
       round(sum(e.revenue) FILTER (d.order_date - e.order_date < 7), 2)::DOUBLE AS rolling_7d_rev,
       round(sum(e.revenue), 2)::DOUBLE AS rolling_30d_rev
FROM days d JOIN days e ON d.product_id = e.product_id AND d.order_date - e.order_date BETWEEN 0 AND 29
GROUP BY d.product_id, d.order_date
