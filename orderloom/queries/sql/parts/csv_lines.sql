SELECT *,
       line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
       list_transform(
           regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
           lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
       ) AS f,
       list_transform(f, lambda field: try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER)) AS ints,
       list_transform(
           f, lambda field: try_cast(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
       ) AS doubles
FROM landing_csv
WHERE trim(line_text, ' ') <> ''
