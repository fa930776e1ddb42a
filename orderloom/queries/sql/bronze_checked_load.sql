-- uses: csv_records
WITH fit AS (
    SELECT feed, file_name
    FROM csv_lines JOIN feed_columns USING (feed)
    WHERE is_header AND list_transform(f, lambda name: lower(coalesce(name, ''))) = expected
), loaded AS (
    SELECT feed, count(*) AS records, count(reason) AS corrupt
    FROM csv_records SEMI JOIN fit USING (feed, file_name)
    GROUP BY feed
), held AS (
    SELECT feed, count(DISTINCT file_name) AS files, count(line_no) AS records
    FROM (SELECT feed, file_name FROM landing_csv EXCEPT FROM fit) LEFT JOIN csv_records USING (feed, file_name)
    GROUP BY feed
)
SELECT feed AS table_name,
       coalesce(loaded.records, 0) AS rows_read,
       coalesce(loaded.records, 0) AS rows_written,
       coalesce(corrupt, 0) AS corrupt_records_caught,
       'Success' AS status,
       coalesce(files, 0) AS files_held_back,
       coalesce(held.records, 0) AS records_held_back
FROM feed_columns LEFT JOIN loaded USING (feed) LEFT JOIN held USING (feed)
