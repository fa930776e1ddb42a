-- uses: dated
WITH yearly AS (
    SELECT order_year,
           customer_id,
           ['Platinum', 'Gold', 'Silver', 'Bronze'][
               ntile(4) OVER (PARTITION BY order_year ORDER BY sum(order_revenue) DESC NULLS LAST, customer_id)
           ] AS tier
    FROM dated
    GROUP BY order_year, customer_id
), moves AS (
    SELECT coalesce(a.order_year, b.order_year - 1) AS from_year,
           coalesce(a.tier, 'Inactive') AS from_tier,
           coalesce(b.tier, 'Inactive') AS to_tier
    FROM yearly a FULL JOIN yearly b ON a.customer_id = b.customer_id AND b.order_year = a.order_year + 1
)
SELECT *, count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY from_year, from_tier) AS share
FROM moves
WHERE from_year IN (SELECT order_year FROM yearly) AND from_year + 1 IN (SELECT order_year FROM yearly)
GROUP BY from_year, from_tier, to_tier
