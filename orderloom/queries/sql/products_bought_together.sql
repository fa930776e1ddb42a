-- uses: silver
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM silver)
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS shared_buyers,
       a.buyers AS buyers_a,
       b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 5
