SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS row_count,
       count(*) - count(day) AS undated_rows,
       count(*) FILTER (received_at::DATE - day >= 1) AS late_rows,
       count(*) FILTER (date_diff('month', day, received_at::DATE) > 0) AS earlier_month_rows,
       max(received_at::DATE - day)::INTEGER AS max_lag_days
FROM (
    SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS day
    FROM order_updates
)
GROUP BY ALL
