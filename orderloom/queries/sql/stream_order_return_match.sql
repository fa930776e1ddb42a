WITH returned AS (
    SELECT order_id,
           count(*) AS return_rows,
           min(CASE WHEN regexp_full_match(return_date, '\d{4}-\d\d-\d\d')
                    THEN try_cast(return_date AS DATE) END) AS first_return_date
    FROM feed_returns
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), placed AS (
    SELECT order_id,
           max(CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
                    THEN try_cast(order_date AS DATE) END) AS order_date
    FROM feed_orders
    WHERE customer_id IS NOT NULL
    GROUP BY order_id
)
SELECT r.*,
       p.order_id IS NOT NULL AS order_seen,
       order_date,
       (first_return_date - order_date)::INTEGER AS days_to_return
FROM returned r LEFT JOIN placed p ON p.order_id = r.order_id
