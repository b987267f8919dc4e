WITH declared (table_name, names) AS (
    VALUES
        ('staging_products', ['product_id', 'product_name', 'category', 'price', 'load_date']),
        ('staging_customers', ['customer_id', 'customer_name', 'region', 'load_date']),
        ('staging_stores', ['store_id', 'store_name', 'region', 'load_date']),
        ('staging_orders', ['order_id', 'customer_id', 'store_id', 'order_date', 'load_date']),
        ('staging_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'load_date'])
),
stored (table_name, cells) AS (
    SELECT 'staging_products', [product_id, product_name, category, price::VARCHAR, load_date::VARCHAR]
    FROM staged_products
    UNION ALL SELECT 'staging_customers', [customer_id, customer_name, NULL, load_date::VARCHAR] FROM staged_customers
    UNION ALL SELECT 'staging_stores', [store_id, store_name, region, load_date::VARCHAR] FROM staged_stores
    UNION ALL SELECT 'staging_orders', [order_id, customer_id, store_id, order_date::VARCHAR, load_date::VARCHAR]
    FROM staged_orders
    UNION ALL SELECT 'staging_order_items',
        [order_item_id, order_id, product_id, quantity::VARCHAR, unit_price::VARCHAR, load_date::VARCHAR]
    FROM staged_order_items
)
SELECT table_name, column_name,
    CASE WHEN column_name LIKE '%date' THEN 'date' WHEN column_name = 'quantity' THEN 'int'
        WHEN column_name LIKE '%price' THEN 'double' ELSE 'string' END AS data_type,
    count(cells) AS row_count, count(cells) - count(cells[place]) AS null_count,
    count(DISTINCT cells[place]) AS distinct_count
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM declared)
LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_name
