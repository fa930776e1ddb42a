-- uses: silver
SELECT category,
       reason_code,
       count(*) AS return_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_of_category,
       avg(CASE WHEN regexp_full_match(return_date, '\d{4}-\d\d-\d\d') THEN try_cast(return_date AS DATE) END
           - order_date) AS avg_days_to_return
FROM (SELECT DISTINCT * FROM feed_returns)
JOIN (SELECT DISTINCT order_id, order_date, category FROM silver) USING (order_id)
GROUP BY category, reason_code
