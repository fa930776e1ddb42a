-- uses: csv_records
SELECT f[1] AS return_id, f[2] AS order_id, f[3] AS return_date, f[4] AS reason_code, doubles[5] AS refund_amount
FROM csv_records
WHERE feed = 'returns' AND reason IS NULL
