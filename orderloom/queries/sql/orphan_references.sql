WITH used AS (
    SELECT 'order_customer' AS link, customer_id AS id FROM feed_orders
    UNION ALL SELECT 'order_product', product_id FROM feed_orders
    UNION ALL SELECT 'return_order', order_id FROM feed_returns
), known AS (
    SELECT 'order_customer' AS link, customer_id AS id FROM feed_customers
    UNION ALL SELECT 'order_product', product_id FROM feed_products
    UNION ALL SELECT 'return_order', order_id FROM feed_orders
), missing AS (
    SELECT link, id AS missing_id, count(*) AS row_count
    FROM used ANTI JOIN known USING (link, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       EXISTS (SELECT 1 FROM known k WHERE k.link = m.link AND lower(trim(k.id, ' ')) = lower(trim(m.missing_id, ' ')))
           AS near_match
FROM missing m
