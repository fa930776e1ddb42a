-- uses: versions
WITH days AS (
    SELECT * FROM versions
    WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_date
        ORDER BY customer_id, product_id, quantity, status, payment_method, discount_pct, shipped_date
    ) = 1
), moves AS (
    SELECT lag(status) OVER history AS from_status,
           status AS to_status,
           order_date - lag(order_date) OVER history AS gap
    FROM days
    WINDOW history AS (PARTITION BY order_id ORDER BY order_date)
)
SELECT from_status, to_status, count(*) AS move_count, avg(gap) AS avg_days, max(gap)::INTEGER AS max_days
FROM moves
WHERE gap IS NOT NULL
GROUP BY ALL
