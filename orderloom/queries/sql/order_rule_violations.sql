WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS ordered,
           CASE WHEN regexp_full_match(shipped_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(shipped_date AS DATE) END AS shipped
    FROM feed_orders
)
SELECT order_id, rule_name, count(*) AS row_count
FROM (
    SELECT order_id, 'missing_key' AS rule_name FROM parsed
        WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
    UNION ALL SELECT order_id, 'bad_quantity' FROM parsed WHERE quantity IS NULL OR quantity < 1
    UNION ALL SELECT order_id, 'bad_order_date' FROM parsed WHERE ordered IS NULL
    UNION ALL SELECT order_id, 'bad_shipped_date' FROM parsed WHERE shipped_date IS NOT NULL AND shipped IS NULL
    UNION ALL SELECT order_id, 'shipped_before_ordered' FROM parsed WHERE shipped < ordered
    UNION ALL SELECT order_id, 'shipped_without_date' FROM parsed
        WHERE status IN ('Shipped', 'Delivered') AND shipped_date IS NULL
    UNION ALL SELECT order_id, 'bad_discount' FROM parsed
        WHERE isnan(discount_pct) OR discount_pct < 0 OR discount_pct > 1
)
GROUP BY ALL
