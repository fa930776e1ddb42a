-- uses: cleansed
SELECT o.*,
       EXISTS (SELECT 1 FROM feed_returns r WHERE r.order_id = o.order_id) AS is_returned,
       p.* EXCLUDE (product_id),
       c.* EXCLUDE (customer_id),
       quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4))
           * (1 - try_cast(discount_pct AS DECIMAL(7, 4))) AS order_revenue,
       (shipped_date - order_date)::INTEGER AS days_to_ship,
       year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month
FROM cleansed o
JOIN feed_products p ON p.product_id = o.product_id
JOIN feed_customers c ON c.customer_id = o.customer_id
