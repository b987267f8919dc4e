SELECT order_year, order_month, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(sales_amount) AS total_sales
FROM sales GROUP BY ALL
