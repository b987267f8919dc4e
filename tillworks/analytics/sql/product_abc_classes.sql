WITH totals AS (
    SELECT product_id, round(sum(sales_amount), 2) AS total_sales, round(total_sales * 100) AS cents
    FROM sales WHERE isfinite(sales_amount) GROUP BY product_id
),
ranked AS (
    SELECT *, sum(cents) OVER (ORDER BY total_sales DESC, product_id) AS so_far, sum(cents) OVER () AS whole FROM totals
)
SELECT product_id, total_sales, so_far / nullif(whole, 0) AS cumulative_share,
    CASE WHEN (so_far - cents) * 100 < whole * 80 THEN 'A' WHEN (so_far - cents) * 100 < whole * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
