-- uses: csv_lines
SELECT file_name,
       r.f[list_position(h.f, 'order_id')] AS order_id,
       r.f[list_position(h.f, 'customer_id')] AS customer_id,
       r.f[list_position(h.f, 'product_id')] AS product_id,
       r.f[list_position(h.f, 'quantity')] AS quantity,
       r.f[list_position(h.f, 'order_date')] AS order_date,
       r.f[list_position(h.f, 'status')] AS status,
       r.f[list_position(h.f, 'payment_method')] AS payment_method,
       r.f[list_position(h.f, 'discount_pct')] AS discount_pct,
       r.f[list_position(h.f, 'shipped_date')] AS shipped_date
FROM csv_lines r JOIN csv_lines h USING (feed, file_name)
WHERE feed = 'orders' AND h.is_header AND NOT r.is_header
