SELECT product_name, sum(sales_amount) AS total_sales,
    row_number() OVER (ORDER BY round(sum(sales_amount), 2) DESC, product_name) AS position
FROM sales GROUP BY product_name
