-- uses: bronze_orders
SELECT * EXCLUDE (_corrupt_record) FROM bronze_orders WHERE _corrupt_record IS NULL
