SELECT (3 - bit_count(grouping(store_region, store_id, category)))::INTEGER AS depth, store_region, store_id, category,
    sum(sales_amount) AS total_sales, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY ROLLUP (store_region, store_id, category) HAVING count(*) > 0
