-- uses: silver
-- Ratios are rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT order_date,
       category,
       round(sum(order_revenue), 2) AS total_revenue,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units_sold,
       sign(sum(order_revenue))
           * ((floor(abs(sum(order_revenue)) * 200)::HUGEINT + count(order_revenue)) // (2 * count(order_revenue)))
           / 100 AS avg_order_value,
       (count(*) FILTER (is_returned) * 20000 + count(*)) // (2 * count(*)) / 10000 AS return_rate
FROM silver
GROUP BY order_date, category
