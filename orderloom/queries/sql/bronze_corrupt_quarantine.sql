-- uses: csv_records
SELECT feed, file_name, line_text AS raw_line, reason FROM csv_records WHERE reason IS NOT NULL
