SELECT DISTINCT customer_id, customer_name, NULL::VARCHAR AS region FROM staged_customers
