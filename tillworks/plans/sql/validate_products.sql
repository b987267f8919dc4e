SELECT line_id, product_id, product_name, category,
    CASE WHEN error_reason IS NULL THEN parsed_price END AS price, load_date, error_reason
FROM checked_products
