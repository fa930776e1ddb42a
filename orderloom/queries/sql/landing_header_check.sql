-- uses: csv_lines, feed_columns
WITH files AS (
    SELECT feed,
           file_name,
           list_transform(coalesce(any_value(f) FILTER (is_header), []), lambda x: lower(coalesce(x, ''))) AS found,
           count(*) FILTER (NOT is_header) AS record_count
    FROM (SELECT DISTINCT feed, file_name FROM landing_csv) LEFT JOIN csv_lines USING (feed, file_name)
    GROUP BY feed, file_name
)
SELECT feed,
       file_name,
       CASE WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'mismatch' END AS verdict,
       len(list_filter(expected, lambda x: NOT list_contains(found, x)))::INTEGER AS missing_count,
       len(list_filter(found, lambda x: NOT list_contains(expected, x)))::INTEGER AS unexpected_count,
       record_count
FROM files JOIN feed_columns USING (feed)
