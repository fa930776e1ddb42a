-- uses: csv_records
SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, f[4] AS subcategory, doubles[5] AS unit_price,
       doubles[6] AS cost_price, f[7] AS supplier_id
FROM csv_records
WHERE feed = 'products' AND reason IS NULL
