WITH loads AS (
    SELECT dataset, load_date, count(*) AS total_rows, count(error_reason) AS rejected_rows
    FROM checked_rows WHERE dataset IN ('orders', 'order_items') GROUP BY ALL
),
baselines AS (
    SELECT *, count(*) OVER past AS n, sum(total_rows) OVER past AS total, sum(rejected_rows) OVER past AS rejected
    FROM loads WINDOW past AS (PARTITION BY dataset ORDER BY load_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT dataset, load_date, total_rows, rejected_rows, total / n AS baseline_rows, rejected / total AS baseline_rate,
    n > 0 AND 2 * n * total_rows NOT BETWEEN total AND 3 * total AS volume_alert,
    n > 0 AND rejected_rows * total > 2 * rejected * total_rows AS reject_alert
FROM baselines
