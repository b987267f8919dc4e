SELECT order_item_id, order_id, product_id, customer_id, store_id, order_date, category, store_region, sales_amount,
    matched_on
FROM sales
