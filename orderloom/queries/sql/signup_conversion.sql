-- uses: silver
WITH signups AS (
    SELECT customer_id,
           min(CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d')
                    THEN try_cast(signup_date AS DATE) END) AS signup_day
    FROM feed_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), waits AS (
    SELECT signup_day, count(order_id) > 0 AS bought, min(order_date) - signup_day AS wait
    FROM signups LEFT JOIN silver USING (customer_id)
    GROUP BY customer_id, signup_day
)
SELECT date_trunc('month', signup_day)::DATE AS signup_month,
       count(*) AS customer_count,
       count(*) FILTER (bought) AS buyers,
       count(*) FILTER (wait BETWEEN 0 AND 30) AS buyers_within_30_days,
       buyers / customer_count AS conversion,
       avg(wait) FILTER (wait >= 0) AS avg_days_to_first_order
FROM waits
GROUP BY signup_month
