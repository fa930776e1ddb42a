-- uses: silver
WITH refunded AS (
    SELECT order_id, sum(try_cast(refund_amount AS DECIMAL(14, 4))) AS refund
    FROM (SELECT DISTINCT * FROM feed_returns)
    GROUP BY order_id
)
SELECT order_year,
       order_month,
       category,
       count(*) AS order_count,
       sum(coalesce(order_revenue, 0))::DOUBLE AS gross_revenue,
       sum(coalesce(refund, 0))::DOUBLE AS refunds,
       sum(coalesce(order_revenue, 0) - coalesce(refund, 0))::DOUBLE AS net_revenue
FROM silver LEFT JOIN refunded USING (order_id)
GROUP BY ALL
