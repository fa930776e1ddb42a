SELECT *, (sum(rows_stored) OVER (ORDER BY delivery_no NULLS FIRST))::BIGINT AS rows_so_far
FROM (
    SELECT delivery_no, count(*) AS rows_stored FROM order_updates GROUP BY delivery_no
    UNION ALL
    SELECT NULL, count(*) FROM feed_orders
)
