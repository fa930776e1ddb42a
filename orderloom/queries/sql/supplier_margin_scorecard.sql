-- uses: silver
SELECT supplier_id,
       count(DISTINCT product_id) AS product_count,
       count(*) AS order_count,
       (sum(order_revenue) FILTER (cost IS NOT NULL))::DOUBLE AS revenue,
       sum(order_revenue - cost)::DOUBLE AS gross_margin,
       count(*) FILTER (cost > order_revenue) AS loss_orders,
       count(*) FILTER (is_returned) / count(*) AS return_rate,
       avg(days_to_ship) FILTER (days_to_ship >= 0) AS avg_days_to_ship
FROM (SELECT *, quantity::DECIMAL(19, 0) * try_cast(cost_price AS DECIMAL(14, 4)) AS cost FROM silver)
GROUP BY supplier_id
