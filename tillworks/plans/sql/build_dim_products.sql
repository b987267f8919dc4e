SELECT DISTINCT product_id, product_name, category FROM staged_products
