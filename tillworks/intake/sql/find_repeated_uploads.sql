SELECT file_path, dataset, first(file_path) OVER copies AS original_path, records,
    (load_date - first(load_date) OVER copies)::INTEGER AS days_apart
FROM upload_files
WHERE records > 0
WINDOW copies AS (PARTITION BY dataset, content ORDER BY load_date, file_path)
QUALIFY row_number() OVER copies > 1
