WITH objects AS (
    SELECT line_text, CASE WHEN json_valid(line_text) THEN line_text END AS j
    FROM landing_json
    WHERE trim(line_text, ' ') <> ''
)
SELECT j ->> 'order_id' AS order_id,
       j ->> 'customer_id' AS customer_id,
       j ->> 'product_id' AS product_id,
       CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> 'quantity' AS INTEGER) END AS quantity,
       j ->> 'order_date' AS order_date,
       j ->> 'status' AS status,
       j ->> 'payment_method' AS payment_method,
       CASE WHEN json_type(j, '$.discount_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(j ->> 'discount_pct' AS DOUBLE) END AS discount_pct,
       j ->> 'shipped_date' AS shipped_date,
       CASE WHEN j IS NULL
              OR (quantity IS NULL AND (j ->> 'quantity') IS NOT NULL)
              OR (discount_pct IS NULL AND (j ->> 'discount_pct') IS NOT NULL)
            THEN line_text END AS _corrupt_record
FROM objects
