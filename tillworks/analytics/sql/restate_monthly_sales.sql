SELECT order_year, order_month, known_on, count(*) AS added_rows, sum(sales_amount) AS added_sales,
    sum(sum(sales_amount)) OVER (PARTITION BY order_year, order_month ORDER BY known_on) AS total_sales,
    known_on - last_day(min(order_date)) > 7 AS is_restatement
FROM sales GROUP BY order_year, order_month, known_on
