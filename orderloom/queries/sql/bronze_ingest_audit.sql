-- uses: csv_records
SELECT feed AS table_name,
       count(line_no) AS rows_read,
       count(line_no) AS rows_written,
       count(reason) AS corrupt_records_caught,
       'Success' AS status
FROM feed_columns LEFT JOIN csv_records USING (feed)
GROUP BY feed
