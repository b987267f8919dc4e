WITH members AS (
    SELECT customer_id, signup_date, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM staged_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM members JOIN staged_orders USING (customer_id)
WHERE order_date >= signup_date
GROUP BY cohort_month, months_since, cohort_size
