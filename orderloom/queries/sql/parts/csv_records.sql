-- uses: csv_lines, feed_columns
SELECT *,
       CASE WHEN len(f) < len(expected) THEN 'too_few_fields'
            WHEN len(f) > len(expected) THEN 'too_many_fields'
            WHEN list_count(list_select(f, int_columns)) > list_count(list_select(ints, int_columns))
              OR list_count(list_select(f, double_columns)) > list_count(list_select(doubles, double_columns))
            THEN 'bad_number' END AS reason
FROM csv_lines JOIN feed_columns USING (feed)
WHERE NOT is_header
