-- uses: silver
SELECT category,
       CASE WHEN rate < 0 THEN 'invalid' WHEN rate = 0 THEN 'none' WHEN rate <= 0.10 THEN 'low'
            WHEN rate <= 0.25 THEN 'medium' WHEN rate <= 1 THEN 'deep' ELSE 'invalid' END AS band,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units_sold,
       sum(order_revenue)::DOUBLE AS revenue,
       sum(quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4)) - order_revenue)::DOUBLE AS discount_given,
       count(*) FILTER (is_returned) / count(*) AS return_rate
FROM (SELECT *, try_cast(discount_pct AS DECIMAL(7, 4)) AS rate FROM silver)
GROUP BY ALL
