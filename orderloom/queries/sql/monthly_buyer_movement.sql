-- uses: dated
WITH bought AS (SELECT DISTINCT customer_id, month_start FROM dated), kinds AS (
    SELECT month_start,
           NOT EXISTS (SELECT 1 FROM bought e WHERE e.customer_id = b.customer_id AND e.month_start < b.month_start)
               AS is_new,
           EXISTS (
               SELECT 1 FROM bought e
               WHERE e.customer_id = b.customer_id AND e.month_start = b.month_start - INTERVAL 1 MONTH
           ) AS is_retained
    FROM bought b
), lapsed AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM bought EXCEPT SELECT * FROM bought
)
SELECT month_start,
       count(*) AS active_buyers,
       count(*) FILTER (is_new) AS new_buyers,
       count(*) FILTER (is_retained) AS retained_buyers,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS won_back_buyers,
       (SELECT count(*) FROM lapsed l WHERE l.month_start = k.month_start) AS lapsed_buyers
FROM kinds k
GROUP BY month_start
