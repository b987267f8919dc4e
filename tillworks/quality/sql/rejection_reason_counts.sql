SELECT dataset, load_date, error_reason, count(*) AS rejected_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, load_date) AS share, min(line_id) AS first_line_id
FROM checked_rows
GROUP BY dataset, load_date, error_reason
QUALIFY error_reason IS NOT NULL
