WITH days AS (SELECT category, order_date, sum(sales_amount) AS total_sales FROM sales GROUP BY ALL)
SELECT d.category, d.order_date, any_value(d.total_sales) AS total_sales,
    sum(past.total_sales) FILTER (d.order_date - past.order_date < 7) / 7 AS average_7d,
    sum(past.total_sales) / 28 AS average_28d
FROM days d JOIN days past
    ON past.category IS NOT DISTINCT FROM d.category AND d.order_date - past.order_date BETWEEN 0 AND 27
GROUP BY d.category, d.order_date
