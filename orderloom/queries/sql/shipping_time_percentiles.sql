-- uses: silver
SELECT country,
       category,
       timed_orders,
       negative_orders,
       sorted[(50 * timed_orders + 99) // 100] AS p50_days,
       sorted[(90 * timed_orders + 99) // 100] AS p90_days,
       sorted[(99 * timed_orders + 99) // 100] AS p99_days,
       list_sum(sorted) / timed_orders AS avg_days
FROM (
    SELECT country,
           category,
           count(*) FILTER (days_to_ship >= 0) AS timed_orders,
           count(*) FILTER (days_to_ship < 0) AS negative_orders,
           list(days_to_ship ORDER BY days_to_ship) FILTER (days_to_ship >= 0) AS sorted
    FROM silver
    WHERE days_to_ship IS NOT NULL
    GROUP BY ALL
)
