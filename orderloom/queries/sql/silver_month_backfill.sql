-- uses: silver
WITH period AS (
    SELECT date_trunc('month', max(order_date)) - INTERVAL 2 MONTH AS first_day, last_day(max(order_date)) AS last_day
    FROM silver
), stored AS (
    SELECT order_date, false AS rebuilt, order_revenue
    FROM silver ANTI JOIN period ON order_date BETWEEN first_day AND last_day
    UNION ALL
    SELECT order_date,
           true,
           quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4))
               * (1 - try_cast(discount_pct AS DECIMAL(7, 4)))
    FROM cleansed
    JOIN product_reload USING (product_id)
    JOIN feed_customers USING (customer_id)
    JOIN period ON order_date BETWEEN first_day AND last_day
)
SELECT year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       rebuilt,
       count(*) AS order_count,
       sum(order_revenue)::DOUBLE AS revenue
FROM stored
GROUP BY ALL
