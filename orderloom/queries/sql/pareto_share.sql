-- uses: abc
SELECT count(*) AS product_count,
       (count(*) + 4) // 5 AS top_count,
       (sum(total_revenue) FILTER (is_top))::DOUBLE AS top_revenue,
       sum(total_revenue)::DOUBLE AS all_revenue,
       top_revenue / nullif(all_revenue, 0) AS top_share
FROM (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST) <= (count(*) OVER () + 4) // 5 AS is_top
    FROM abc
)
