-- uses: silver
SELECT category,
       count(*) AS order_count,
       count(*) FILTER (is_returned) AS returned_orders,
       (returned_orders * 20000 + order_count) // (2 * order_count) / 10000 AS return_rate
FROM silver
GROUP BY category
