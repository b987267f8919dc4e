WITH totals AS (
    SELECT store_region, order_year, order_month, product_id, product_name, sum(sales_amount) AS total_sales
    FROM sales GROUP BY ALL
)
SELECT store_region, order_year, order_month,
    (row_number() OVER (market ORDER BY round(total_sales, 2) DESC, product_id))::INTEGER AS position,
    product_id, product_name, total_sales, total_sales / sum(total_sales) OVER market AS share
FROM totals
WINDOW market AS (PARTITION BY store_region, order_year, order_month)
QUALIFY position <= 10
