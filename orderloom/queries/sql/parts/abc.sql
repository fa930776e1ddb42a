-- uses: silver
SELECT product_id,
       product_name,
       total_revenue,
       reached::DOUBLE / nullif(whole, 0)::DOUBLE AS cum_pct,
       CASE WHEN whole = 0 THEN 'C'
            WHEN reached * sign(whole) <= 0.80 * abs(whole) THEN 'A'
            WHEN reached * sign(whole) <= 0.95 * abs(whole) THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *,
           sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST) AS reached,
           sum(total_revenue) OVER () AS whole
    FROM (SELECT product_id, product_name, round(sum(order_revenue), 2) AS total_revenue FROM silver GROUP BY ALL)
)
