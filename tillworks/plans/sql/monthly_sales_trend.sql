SELECT order_year, order_month, sum(sales_amount) AS total_sales FROM sales GROUP BY ALL
