WITH moments AS (
    SELECT DISTINCT delivery_no AS moment, unnest([false, true]) AS is_after FROM order_updates
), arrived AS (
    SELECT * REPLACE (
        if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_date,
        if(regexp_full_match(shipped_date, '\d{4}-\d\d-\d\d'), try_cast(shipped_date AS DATE), NULL) AS shipped_date,
        CASE WHEN NOT isnan(discount_pct) THEN discount_pct ELSE (
            SELECT quantile_disc(f.discount_pct, 0.5) FROM feed_orders f
            WHERE f.order_id IS NOT NULL AND f.customer_id IS NOT NULL AND NOT isnan(f.discount_pct)
        ) END AS discount_pct
    )
    FROM (SELECT * FROM feed_orders UNION ALL BY NAME SELECT * FROM order_updates)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), winners AS (
    SELECT * FROM moments JOIN arrived ON delivery_no IS NULL OR delivery_no < moment + is_after::INTEGER
    QUALIFY row_number() OVER (
        PARTITION BY moment, is_after, order_id
        ORDER BY order_date DESC NULLS LAST, customer_id, product_id, quantity, status, payment_method,
                 discount_pct, shipped_date
    ) = 1
), states AS (
    SELECT moment, is_after, order_id, order_date,
           (order_date, customer_id, product_id, quantity, status, payment_method, discount_pct, shipped_date) AS held,
           sum(quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4))
               * (1 - try_cast(discount_pct AS DECIMAL(7, 4)))) AS revenue
    FROM winners JOIN feed_products USING (product_id) JOIN feed_customers USING (customer_id)
    GROUP BY ALL
)
SELECT moment AS delivery_no, order_id,
       CASE WHEN a.is_after IS NULL THEN 'inserted' WHEN b.is_after IS NULL THEN 'removed' ELSE 'updated' END
           AS change_kind,
       a.order_date AS old_order_date, b.order_date AS new_order_date,
       a.revenue::DOUBLE AS old_revenue, b.revenue::DOUBLE AS new_revenue,
       (coalesce(b.revenue, 0) - coalesce(a.revenue, 0))::DOUBLE AS revenue_change
FROM (SELECT * FROM states WHERE NOT is_after) a
FULL JOIN (SELECT * FROM states WHERE is_after) b USING (moment, order_id)
WHERE a.held IS DISTINCT FROM b.held
