-- uses: silver
SELECT (SELECT count(*) FROM feed_orders) AS raw_rows,
       (SELECT count(*) FROM feed_orders WHERE order_id IS NULL OR customer_id IS NULL) AS missing_key_rows,
       (SELECT count(*) - count(DISTINCT order_id) FROM versions) AS superseded_rows,
       (SELECT count(*) FROM cleansed ANTI JOIN feed_products USING (product_id)) AS unknown_product_orders,
       (SELECT count(*) FROM cleansed
        SEMI JOIN feed_products USING (product_id) ANTI JOIN feed_customers USING (customer_id))
           AS unknown_customer_orders,
       (SELECT count(*) - count(DISTINCT order_id) FROM silver) AS extra_rows,
       (SELECT count(*) FROM silver) AS silver_rows
