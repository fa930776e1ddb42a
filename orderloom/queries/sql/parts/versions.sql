-- uses: raw_orders
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(shipped_date, '\d{4}-\d\d-\d\d')
         THEN try_cast(shipped_date AS DATE) END AS shipped_date,
    CASE WHEN NOT isnan(discount_pct) THEN discount_pct ELSE (
        SELECT quantile_disc(f.discount_pct, 0.5)
        FROM feed_orders f
        WHERE f.order_id IS NOT NULL AND f.customer_id IS NOT NULL AND NOT isnan(f.discount_pct)
    ) END AS discount_pct
)
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
