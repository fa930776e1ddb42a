-- uses: bronze_orders
SELECT * FROM bronze_orders
