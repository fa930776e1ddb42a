-- uses: dated
SELECT trading_day, category, count(*) AS waiting_orders, coalesce(sum(order_revenue), 0)::DOUBLE AS waiting_revenue
FROM (SELECT DISTINCT order_date AS trading_day FROM dated)
JOIN dated ON order_date <= trading_day AND shipped_date > trading_day
GROUP BY ALL
