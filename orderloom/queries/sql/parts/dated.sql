-- uses: silver
SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM silver WHERE order_date IS NOT NULL
