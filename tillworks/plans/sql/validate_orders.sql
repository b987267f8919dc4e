SELECT line_id, order_id, customer_id, store_id,
    CASE WHEN error_reason IS NULL THEN parsed_date END AS order_date, status, load_date, error_reason
FROM checked_orders
