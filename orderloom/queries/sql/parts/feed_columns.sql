SELECT * FROM (VALUES
    ('orders', ['order_id', 'customer_id', 'product_id', 'quantity', 'order_date', 'status', 'payment_method',
                'discount_pct', 'shipped_date'], [4], [8]),
    ('customers', ['customer_id', 'name', 'email', 'city', 'state', 'country', 'signup_date', 'segment'], [], []),
    ('products', ['product_id', 'product_name', 'category', 'subcategory', 'unit_price', 'cost_price', 'supplier_id'],
     [], [5, 6]),
    ('returns', ['return_id', 'order_id', 'return_date', 'reason_code', 'refund_amount'], [], [5])
) AS feeds (feed, expected, int_columns, double_columns)
