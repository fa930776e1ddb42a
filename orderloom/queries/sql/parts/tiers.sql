-- uses: silver
SELECT *,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][ntile(4) OVER (ORDER BY clv DESC NULLS LAST, customer_id, name)]
           AS loyalty_tier
FROM (SELECT customer_id, name, sum(order_revenue) AS clv FROM silver GROUP BY ALL)
