-- uses: abc, dated
WITH sold AS (
    SELECT product_id, product_name, month_start, coalesce(quantity, 0) AS units FROM dated
), idle AS (
    SELECT product_id,
           product_name,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sold), INTERVAL 1 MONTH))::DATE,
           0
    FROM sold
    GROUP BY product_id, product_name
), demand AS (
    SELECT product_id, product_name, CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS variation
    FROM (
        SELECT product_id, product_name, month_start, sum(units) AS units
        FROM (FROM sold UNION ALL FROM idle)
        GROUP BY ALL
    )
    GROUP BY product_id, product_name
)
SELECT a.product_id,
       a.product_name,
       total_revenue::DOUBLE AS total_revenue,
       abc_class,
       variation AS demand_variation,
       CASE WHEN round(variation, 12) <= 0.5 THEN 'X' WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM abc a
LEFT JOIN demand d ON d.product_id = a.product_id AND d.product_name IS NOT DISTINCT FROM a.product_name
