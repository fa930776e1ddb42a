-- uses: silver
SELECT payment_method,
       count(*) AS total_orders,
       count(*) FILTER (shipped) AS shipped_orders,
       count(*) FILTER (is_returned) AS returned_orders,
       100 * shipped_orders / total_orders AS order_to_ship_pcent,
       100 * returned_orders / total_orders AS order_to_return_pcent,
       100 * count(*) FILTER (shipped AND is_returned) / nullif(shipped_orders, 0) AS shipped_return_pcent
FROM (SELECT *, status IN ('Shipped', 'Delivered') AS shipped FROM silver)
GROUP BY payment_method
