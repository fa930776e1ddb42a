-- uses: product_months
SELECT *,
       sum(product_revenue) OVER peers AS category_monthly_revenue,
       sign(product_revenue) * sign(category_monthly_revenue) * (
           (abs(product_revenue) * 2000000 + abs(category_monthly_revenue) * 100)::HUGEINT
           // nullif(abs(category_monthly_revenue) * 200, 0)::HUGEINT
       ) / 100 AS percent_of_total_revenue,
       lag(product_revenue) OVER history AS prev_month_revenue,
       product_revenue - prev_month_revenue AS mom_revenue_change,
       (dense_rank() OVER (peers ORDER BY product_revenue DESC NULLS LAST))::INTEGER AS category_rank
FROM product_months
WINDOW peers AS (PARTITION BY order_year, order_month, category),
       history AS (
           PARTITION BY product_id
           ORDER BY order_year NULLS FIRST, order_month, category NULLS FIRST, product_name NULLS FIRST
       )
QUALIFY category_rank <= 3
