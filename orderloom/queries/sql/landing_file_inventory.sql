SELECT feed AS folder, file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes FROM landing_csv GROUP BY ALL
UNION ALL
SELECT 'orders_json', file_name, sum(strlen(line_text) + 1)::BIGINT FROM landing_json GROUP BY file_name
