WITH all_orders AS (
    SELECT order_id, customer_id, store_id, order_date, false AS mended FROM staged_orders
    UNION ALL SELECT order_id, customer_id, store_id, order_date, true FROM repaired_orders WHERE error_reason IS NULL
),
all_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, false AS mended FROM staged_order_items
    UNION ALL SELECT order_item_id, order_id, product_id, quantity, unit_price, true
    FROM repaired_order_items WHERE error_reason IS NULL
)
SELECT order_item_id, order_id, product_id, customer_id, store_id, order_date, category, region AS store_region,
    quantity * unit_price AS sales_amount, i.mended OR o.mended AS recovered
FROM all_items i
JOIN all_orders o USING (order_id)
JOIN staged_products USING (product_id)
JOIN staged_customers USING (customer_id)
JOIN staged_stores USING (store_id)
