-- uses: silver
SELECT customer_id,
       name,
       segment,
       round(sum(order_revenue), 2) AS customer_lifetime_value,
       max(order_date) AS last_order_date,
       (sum(gap) * 20 + count(gap)) // (2 * count(gap)) / 10 AS avg_days_between_purchases,
       rank() OVER (ORDER BY round(sum(order_revenue), 2) DESC NULLS LAST) AS purchase_rank,
       (max(max(order_date)) OVER () - max(order_date))::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order >= 90 THEN 'At Risk' ELSE 'Active' END AS churn_signal
FROM (
    SELECT *, order_date - lag(order_date) OVER history AS gap
    FROM silver
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, name NULLS FIRST, segment NULLS FIRST)
)
GROUP BY customer_id, name, segment
