-- uses: dated
SELECT day AS order_date,
       count(DISTINCT customer_id) FILTER (o.order_date = day) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (o.order_date > day - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT DISTINCT order_date AS day FROM dated) JOIN dated o ON o.order_date BETWEEN day - 29 AND day
GROUP BY day
