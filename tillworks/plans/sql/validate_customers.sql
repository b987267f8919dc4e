SELECT line_id, customer_id, customer_name, city, state,
    CASE WHEN error_reason IS NULL THEN parsed_date END AS signup_date, load_date, error_reason
FROM checked_customers
