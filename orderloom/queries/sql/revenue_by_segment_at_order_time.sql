-- uses: dated, segment_history
SELECT order_year,
       order_month,
       h.segment,
       count(*) AS order_count,
       sum(order_revenue)::DOUBLE AS revenue,
       count(*) FILTER (h.segment IS DISTINCT FROM o.segment) AS reassigned_orders
FROM dated o JOIN segment_history h USING (customer_id)
WHERE coalesce(valid_from <= order_date::TIMESTAMP, true) AND coalesce(valid_to > order_date::TIMESTAMP, true)
GROUP BY order_year, order_month, h.segment
