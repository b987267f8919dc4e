SELECT file_path, record_no, load_date, cells[1] AS customer_id, cells[2] AS customer_name, cells[3] AS city,
    cells[4] AS state, cells[5] AS signup_date
FROM upload_records WHERE dataset = 'customers'
