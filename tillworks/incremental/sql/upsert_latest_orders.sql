SELECT order_id, customer_id, store_id, parsed_date AS order_date, status, load_date,
    min(load_date) OVER (PARTITION BY order_id) AS first_load_date, count(*) OVER (PARTITION BY order_id) AS versions
FROM checked_orders
WHERE field_fault IS NULL AND parent_fault IS NULL
QUALIFY copy_no = max(copy_no) OVER (PARTITION BY order_id)
