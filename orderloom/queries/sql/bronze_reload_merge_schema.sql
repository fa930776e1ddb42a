SELECT * EXCLUDE (brand), NULL::VARCHAR AS supplier_id, brand FROM product_reload
