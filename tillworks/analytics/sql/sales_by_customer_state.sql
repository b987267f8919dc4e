WITH homes AS (
    SELECT customer_id, state,
        if(load_date = min(load_date) OVER (PARTITION BY customer_id), DATE '0001-01-01', load_date) AS since
    FROM checked_customers WHERE error_reason IS NULL OR error_reason = 'duplicate customer_id'
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY line_id DESC) = 1
)
SELECT state, order_year, order_month, count(*) AS line_count, sum(sales_amount) AS total_sales
FROM sales s ASOF LEFT JOIN homes h ON s.customer_id = h.customer_id AND s.order_date >= h.since
GROUP BY ALL
