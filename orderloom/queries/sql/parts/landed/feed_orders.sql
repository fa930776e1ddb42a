-- uses: bronze_orders
SELECT * EXCLUDE (_corrupt_record) FROM bronze_orders
