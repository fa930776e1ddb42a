-- uses: csv_records
SELECT f[1] AS order_id, f[2] AS customer_id, f[3] AS product_id, ints[4] AS quantity, f[5] AS order_date,
       f[6] AS status, f[7] AS payment_method, doubles[8] AS discount_pct, f[9] AS shipped_date,
       CASE WHEN reason IS NOT NULL THEN line_text END AS _corrupt_record
FROM csv_records
WHERE feed = 'orders'
