-- uses: versions
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC NULLS LAST, customer_id, product_id, quantity, status, payment_method,
             discount_pct, shipped_date
) = 1
