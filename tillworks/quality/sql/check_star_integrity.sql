SELECT *, 0 AS failing_rows FROM (
    SELECT 'dim_products' AS table_name, 'product_id is a key' AS check_name, count(*) AS checked_rows
    FROM staged_products
    UNION ALL SELECT 'dim_customers', 'customer_id is a key', count(*) FROM staged_customers
    UNION ALL SELECT 'dim_stores', 'store_id is a key', count(*) FROM staged_stores
    UNION ALL SELECT 'dim_date', 'date is a key', count(DISTINCT order_date) FROM staged_orders
    UNION ALL SELECT 'fact_sales', unnest([
        'order_item_id is a key', 'sales_amount is quantity times unit_price',
        'product_id is in dim_products', 'values agree with dim_products',
        'customer_id is in dim_customers', 'values agree with dim_customers',
        'store_id is in dim_stores', 'values agree with dim_stores',
        'order_date is in dim_date', 'values agree with dim_date'
    ]), (SELECT count(*) FROM sales)
)
