WITH this_month AS (
    SELECT category, product_id, date_trunc('month', order_date)::DATE AS month,
        sum(quantity) AS units, sum(sales_amount) AS amount
    FROM sales WHERE isfinite(sales_amount) GROUP BY ALL
),
month_before AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM this_month)
SELECT coalesce(t.category, b.category) AS category, month, coalesce(sum(b.amount), 0) AS previous_sales,
    coalesce(sum(b.amount) FILTER (t.amount IS NULL), 0) AS lapsed_sales,
    sum(t.units * b.amount / b.units) / sum(b.amount) FILTER (t.amount IS NOT NULL) AS volume_index,
    sum(t.amount) FILTER (b.amount IS NOT NULL) / sum(t.units * b.amount / b.units) AS price_index,
    coalesce(sum(t.amount) FILTER (b.amount IS NULL), 0) AS new_sales, coalesce(sum(t.amount), 0) AS total_sales
FROM this_month t FULL JOIN month_before b USING (product_id, month)
WHERE month > (SELECT min(month) FROM this_month) AND month <= (SELECT max(month) FROM this_month)
GROUP BY 1, 2
