-- uses: csv_lines, feed_columns
WITH header_fields AS (
    SELECT feed,
           file_name,
           generate_subscripts(f, 1)::INTEGER AS column_no,
           unnest(f) AS column_name,
           list_contains(list_transform(f, lambda x: lower(coalesce(x, ''))), expected[1]) AS has_key
    FROM csv_lines JOIN feed_columns USING (feed)
    WHERE is_header
), cells AS (
    SELECT h.*, r.f[column_no] AS cell, r.ints[column_no] AS as_int, r.doubles[column_no] AS as_double
    FROM header_fields h LEFT JOIN csv_lines r ON r.feed = h.feed AND r.file_name = h.file_name AND NOT r.is_header
)
SELECT feed,
       file_name,
       column_no,
       column_name,
       count(cell) AS filled_values,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(as_int) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
           WHEN count(as_double) THEN 'double'
           WHEN count(CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE) END) THEN 'date'
           ELSE 'string' END AS inferred_type,
       has_key
FROM cells
GROUP BY feed, file_name, column_no, column_name, has_key
