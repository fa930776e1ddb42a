-- uses: dated
WITH measures AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency,
           coalesce(sum(order_revenue), 0) AS spend,
           count(*) OVER () AS n
    FROM dated
    GROUP BY customer_id
)
SELECT customer_id,
       recency_days,
       frequency,
       spend::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS m_score
FROM measures
