WITH months AS (
    SELECT store_id, order_year, order_month, order_year * 12 + order_month AS n, sum(sales_amount) AS total_sales
    FROM sales GROUP BY ALL
)
SELECT m.store_id, m.order_year, m.order_month, m.total_sales, m.total_sales / last_month.total_sales AS month_ratio,
    m.total_sales / last_year.total_sales AS year_ratio,
    sum(m.total_sales) OVER (PARTITION BY m.store_id, m.order_year ORDER BY m.order_month) AS ytd_sales
FROM months m
LEFT JOIN months last_month ON last_month.store_id = m.store_id AND last_month.n = m.n - 1
LEFT JOIN months last_year ON last_year.store_id = m.store_id AND last_year.n = m.n - 12
