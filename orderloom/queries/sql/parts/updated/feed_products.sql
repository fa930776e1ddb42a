SELECT product_id, product_name, category, subcategory, unit_price, cost_price, supplier_id
FROM product_reload
LEFT JOIN (SELECT product_id, min(supplier_id) AS supplier_id FROM main.feed_products GROUP BY ALL) USING (product_id)
