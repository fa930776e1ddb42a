-- uses: silver
SELECT order_year, order_month, category, product_id, product_name, round(sum(order_revenue), 2) AS product_revenue
FROM silver
GROUP BY ALL
