-- uses: csv_records
SELECT file_name,
       count(*) AS rows_stored,
       count(reason) AS corrupt_rows,
       count(*) FILTER (f[1] IS NULL OR f[2] IS NULL) AS missing_key_rows
FROM csv_records
WHERE feed = 'orders'
GROUP BY file_name
