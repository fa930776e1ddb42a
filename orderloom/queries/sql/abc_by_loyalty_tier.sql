-- uses: abc, tiers
SELECT abc_class,
       loyalty_tier,
       count(*) AS order_count,
       count(DISTINCT s.customer_id) AS buyers,
       sum(order_revenue)::DOUBLE AS revenue,
       revenue / (SELECT nullif(sum(order_revenue), 0)::DOUBLE FROM silver) AS revenue_share
FROM silver s
JOIN abc p ON p.product_id = s.product_id AND p.product_name IS NOT DISTINCT FROM s.product_name
JOIN tiers t ON t.customer_id = s.customer_id AND t.name IS NOT DISTINCT FROM s.name
GROUP BY abc_class, loyalty_tier
