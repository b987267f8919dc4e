WITH total AS (SELECT coalesce(sum(sales_amount), 0) FROM sales)
SELECT 'staging_' || dataset AS output_name, count(line_id) - count(error_reason) AS row_count,
    NULL::DOUBLE AS total_sales
FROM expected_headers LEFT JOIN checked_rows USING (dataset) GROUP BY dataset
UNION ALL SELECT 'rejected_' || dataset, count(error_reason), NULL
FROM expected_headers LEFT JOIN checked_rows USING (dataset) GROUP BY dataset
UNION ALL SELECT 'dim_products', count(*), NULL FROM staged_products
UNION ALL SELECT 'dim_customers', count(*), NULL FROM staged_customers
UNION ALL SELECT 'dim_stores', count(*), NULL FROM staged_stores
UNION ALL SELECT 'dim_date', count(DISTINCT order_date), NULL FROM staged_orders
UNION ALL SELECT 'fact_sales', count(*), (FROM total) FROM sales
UNION ALL SELECT 'sales_by_category', count(DISTINCT [category]), (FROM total) FROM sales
UNION ALL SELECT 'monthly_sales_trend', count(DISTINCT [order_year, order_month]), (FROM total) FROM sales
UNION ALL SELECT 'top_products', count(DISTINCT product_name), (FROM total) FROM sales
