SELECT line_id, order_item_id, order_id, product_id,
    CASE WHEN error_reason IS NULL THEN parsed_quantity END AS quantity,
    CASE WHEN error_reason IS NULL THEN parsed_price END AS unit_price, load_date, error_reason
FROM checked_order_items
WHERE load_date = (SELECT max(load_date) FROM raw_order_items)
