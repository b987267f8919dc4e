WITH lost_products AS (
    SELECT 'products' AS dataset, line_id, product_id AS business_id, 'price must be finite' AS error_reason
    FROM staged_products WHERE NOT isfinite(price)
),
strict_orders AS (
    SELECT 'orders', line_id, order_id,
        CASE WHEN customer_id NOT IN (SELECT customer_id FROM staged_customers) THEN 'invalid customer_id foreign key'
            WHEN store_id NOT IN (SELECT store_id FROM staged_stores) THEN 'invalid store_id foreign key' END AS reason
    FROM staged_orders
),
strict_items AS (
    SELECT 'order_items', line_id, order_item_id,
        CASE WHEN NOT isfinite(unit_price) THEN 'unit_price must be finite'
            WHEN order_id NOT IN (SELECT order_id FROM strict_orders o WHERE o.reason IS NULL)
                THEN 'invalid order_id foreign key'
            WHEN product_id NOT IN (SELECT product_id FROM staged_products WHERE isfinite(price))
                THEN 'invalid product_id foreign key' END AS reason
    FROM staged_order_items
)
FROM lost_products
UNION ALL FROM strict_orders WHERE reason IS NOT NULL
UNION ALL FROM strict_items WHERE reason IS NOT NULL
