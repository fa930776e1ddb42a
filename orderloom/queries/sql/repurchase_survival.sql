-- uses: dated
WITH customers AS (
    SELECT len(days) > 1 AS came_back, coalesce(days[2], max(days[-1]) OVER ()) - days[1] AS duration
    FROM (SELECT list(DISTINCT order_date ORDER BY order_date) AS days FROM dated GROUP BY customer_id)
), steps AS (
    SELECT duration::INTEGER AS duration_days,
           (SELECT count(*) FROM customers o WHERE o.duration >= c.duration) AS at_risk,
           count(*) AS repurchased
    FROM customers c
    WHERE came_back
    GROUP BY duration
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
