-- uses: cleansed
WITH known AS (
    SELECT 'customer' AS kind, customer_id AS id FROM feed_customers
    UNION SELECT 'product', product_id FROM feed_products
), sole AS (
    SELECT kind, lower(trim(id, ' ')) AS loose, min(id) AS id FROM known GROUP BY kind, loose HAVING count(*) = 1
)
SELECT order_id, order_date, customer_id, c.id AS repaired_customer_id, product_id, p.id AS repaired_product_id,
       EXISTS (SELECT 1 FROM known k WHERE k.kind = 'customer' AND k.id = coalesce(c.id, customer_id))
           AND EXISTS (SELECT 1 FROM known k WHERE k.kind = 'product' AND k.id = coalesce(p.id, product_id)) AS recovered
FROM cleansed
LEFT JOIN sole c ON c.kind = 'customer' AND c.loose = lower(trim(customer_id, ' ')) AND c.id <> customer_id
LEFT JOIN sole p ON p.kind = 'product' AND p.loose = lower(trim(product_id, ' ')) AND p.id <> product_id
WHERE c.id IS NOT NULL OR p.id IS NOT NULL
