SELECT 'customers' AS dataset, customer_id AS parent_id, load_date
FROM staged_customers ANTI JOIN staged_orders USING (customer_id)
UNION ALL SELECT 'stores', store_id, load_date FROM staged_stores ANTI JOIN staged_orders USING (store_id)
UNION ALL SELECT 'orders', order_id, load_date FROM staged_orders ANTI JOIN staged_order_items USING (order_id)
UNION ALL SELECT 'products', product_id, load_date FROM staged_products ANTI JOIN staged_order_items USING (product_id)
