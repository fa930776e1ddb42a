-- uses: cleansed
WITH before AS (
    SELECT product_id, max(try_cast(unit_price AS DECIMAL(14, 4))) AS price FROM feed_products GROUP BY ALL
), after AS (
    SELECT product_id, max(try_cast(unit_price AS DECIMAL(14, 4))) AS price FROM product_reload GROUP BY ALL
), changes AS (
    SELECT coalesce(b.product_id, a.product_id) AS product_id,
           CASE WHEN b.product_id IS NULL THEN 'added'
                WHEN a.product_id IS NULL THEN 'dropped'
                WHEN a.price IS DISTINCT FROM b.price THEN 'repriced' END AS change_kind,
           b.price AS was,
           a.price AS now
    FROM before b FULL JOIN after a ON a.product_id = b.product_id
), sold AS (
    SELECT order_id, product_id, quantity::DECIMAL(19, 0) * (1 - try_cast(discount_pct AS DECIMAL(7, 4))) AS units
    FROM cleansed
)
SELECT product_id,
       change_kind,
       was::DOUBLE AS old_price,
       now::DOUBLE AS new_price,
       count(order_id) AS order_count,
       sum(units * was)::DOUBLE AS old_revenue,
       sum(units * now)::DOUBLE AS new_revenue
FROM changes LEFT JOIN sold USING (product_id)
WHERE product_id IS NOT NULL AND change_kind IS NOT NULL
GROUP BY product_id, change_kind, was, now
