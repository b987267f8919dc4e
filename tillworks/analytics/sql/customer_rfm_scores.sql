WITH habits AS (
    SELECT customer_id, ((SELECT max(load_date) FROM raw_orders) - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, round(sum(sales_amount), 2) AS total_sales
    FROM sales WHERE isfinite(sales_amount) AND order_date <= (SELECT max(load_date) FROM raw_orders)
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM habits
