-- uses: dated
WITH snapshots AS (
    SELECT DISTINCT least(last_day(order_date), max(order_date) OVER ()) AS snapshot_date FROM dated
), idle AS (
    SELECT snapshot_date, snapshot_date - max(order_date) AS days
    FROM snapshots JOIN dated ON order_date <= snapshot_date
    GROUP BY snapshot_date, customer_id
)
SELECT snapshot_date,
       count(*) AS customer_count,
       count(*) FILTER (days >= 90) AS at_risk_customers,
       count(*) FILTER (days < 90) AS active_customers,
       at_risk_customers / customer_count AS at_risk_share
FROM idle
GROUP BY snapshot_date
