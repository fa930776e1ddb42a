WITH cells AS (
    SELECT 'feed_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feed_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feed_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'feed_returns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_returns) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *,
           true AS is_cell,
           column_name IN ('quantity', 'discount_pct', 'unit_price', 'cost_price', 'refund_amount') AS is_number,
           CASE WHEN is_number THEN nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE) END AS number,
           CASE WHEN NOT is_number THEN cell END AS text
    FROM cells
)
SELECT table_name,
       column_name,
       count(is_cell) AS row_count,
       count(is_cell) - count(number) - count(text) AS missing_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length,
       min(number) AS min_value,
       max(number) AS max_value
FROM information_schema.columns LEFT JOIN typed USING (table_name, column_name)
WHERE table_name IN ('feed_orders', 'feed_customers', 'feed_products', 'feed_returns')
GROUP BY table_name, column_name
