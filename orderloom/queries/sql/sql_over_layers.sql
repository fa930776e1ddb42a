-- uses: daily_sales
WITH b AS (
    SELECT date_trunc('month', CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
                                    THEN try_cast(order_date AS DATE) END) AS month,
           count(*) AS n
    FROM feed_orders
    GROUP BY ALL
), s AS (
    SELECT date_trunc('month', order_date) AS month, count(*) AS n, sum(order_revenue) AS revenue
    FROM silver
    GROUP BY ALL
), g AS (
    SELECT date_trunc('month', order_date) AS month, sum(order_count) AS n, sum(total_revenue) AS revenue
    FROM daily_sales
    GROUP BY ALL
)
SELECT b.month::DATE AS month_start,
       b.n AS bronze_rows,
       coalesce(s.n, 0) AS silver_rows,
       coalesce(g.n, 0)::BIGINT AS gold_orders,
       s.revenue::DOUBLE AS silver_revenue,
       g.revenue::DOUBLE AS gold_revenue
FROM b
LEFT JOIN s ON s.month IS NOT DISTINCT FROM b.month
LEFT JOIN g ON g.month IS NOT DISTINCT FROM b.month
