WITH daily AS (
    FROM checked_customers WHERE field_fault IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, load_date)
),
changes AS (
    FROM daily
    QUALIFY [customer_name, city, state] IS DISTINCT FROM
        lag([customer_name, city, state]) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version, customer_name, city, state,
    load_date AS valid_from, lead(load_date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_date)
