-- uses: cleansed
WITH customers AS (
    SELECT *, dense_rank() OVER (ORDER BY customer_id) AS customer_key FROM feed_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name, email, city, state, country, signup_date, segment) = 1
), products AS (
    SELECT *, dense_rank() OVER (ORDER BY product_id) AS product_key FROM feed_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, subcategory, unit_price) = 1
)
SELECT order_id, coalesce(customer_key, 0) AS customer_key, coalesce(product_key, 0) AS product_key,
       coalesce(strftime(order_date, '%Y%m%d')::INTEGER, 0) AS date_key,
       quantity, status, payment_method, discount_pct, shipped_date,
       EXISTS (SELECT 1 FROM feed_returns r WHERE r.order_id = o.order_id) AS is_returned,
       (quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4))
           * (1 - try_cast(discount_pct AS DECIMAL(7, 4))))::DOUBLE AS order_revenue,
       c.customer_id, segment, p.product_id, category, order_date
FROM cleansed o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
