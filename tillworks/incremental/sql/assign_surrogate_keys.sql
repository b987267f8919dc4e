SELECT dataset, business_id, row_number() OVER (PARTITION BY dataset ORDER BY load_date, line_id) AS surrogate_key
FROM checked_rows
WHERE dataset <> 'order_items' AND copy_no = 1 AND trim(business_id, ' ') <> ''
QUALIFY error_reason IS NULL
