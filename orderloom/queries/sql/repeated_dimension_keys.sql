-- uses: cleansed
SELECT 'customer' AS dimension,
       c.customer_id AS key_value,
       count(*) AS row_count,
       count(DISTINCT c) AS distinct_rows,
       (SELECT count(*) FROM cleansed o WHERE o.customer_id = c.customer_id) AS affected_orders
FROM feed_customers c
GROUP BY c.customer_id
HAVING count(c.customer_id) > 1
UNION ALL
SELECT 'product',
       p.product_id,
       count(*),
       count(DISTINCT p),
       (SELECT count(*) FROM cleansed o WHERE o.product_id = p.product_id)
FROM feed_products p
GROUP BY p.product_id
HAVING count(p.product_id) > 1
