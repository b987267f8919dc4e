SELECT file_path, record_no,
    CASE WHEN line = header_line THEN 'repeated header' WHEN len(fields) < len(header) THEN 'too few fields'
        ELSE 'too many fields' END AS problem,
    len(header)::INTEGER AS header_fields, len(fields)::INTEGER AS record_fields, line AS raw_line
FROM upload_records
WHERE line = header_line OR len(fields) <> len(header)
