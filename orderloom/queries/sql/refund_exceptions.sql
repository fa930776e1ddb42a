-- uses: silver
WITH sold AS (
    SELECT order_id, order_date, status, max(order_revenue) AS order_revenue FROM silver GROUP BY ALL
), filed AS (
    SELECT order_id,
           try_cast(refund_amount AS DECIMAL(14, 4)) AS amount,
           CASE WHEN regexp_full_match(return_date, '\d{4}-\d\d-\d\d') THEN try_cast(return_date AS DATE) END AS day
    FROM (SELECT DISTINCT * FROM feed_returns)
), checked AS (
    SELECT order_id,
           unnest([
               CASE WHEN round(sum(amount), 2) > round(order_revenue, 2) THEN 'refund_exceeds_revenue' END,
               CASE WHEN min(amount) < 0 THEN 'negative_refund' END,
               CASE WHEN min(day) < order_date THEN 'returned_before_ordered' END,
               CASE WHEN coalesce(status, '') NOT IN ('Shipped', 'Delivered') THEN 'returned_unshipped' END
           ]) AS finding,
           count(*) AS return_count,
           sum(amount)::DOUBLE AS refunded,
           order_revenue::DOUBLE AS order_revenue
    FROM sold JOIN filed USING (order_id)
    GROUP BY order_id, order_date, status, sold.order_revenue
)
SELECT * FROM checked WHERE finding IS NOT NULL
