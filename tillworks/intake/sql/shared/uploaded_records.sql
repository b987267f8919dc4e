-- The data files among the uploads with their headers, and their records split into fields.
expected_headers (dataset, expected) AS (
    VALUES
        ('customers', ['customer_id', 'customer_name', 'city', 'state', 'signup_date']),
        ('products', ['product_id', 'product_name', 'category', 'price']),
        ('stores', ['store_id', 'store_name', 'city', 'state', 'region']),
        ('orders', ['order_id', 'customer_id', 'store_id', 'order_date', 'status']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
),
upload_texts AS (
    SELECT *, split_part(file_path, '/', 2) AS dataset,
        try_cast(split_part(file_path, '/', 3)[11:] AS DATE) AS load_date,
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n')
            IF trim(line, ' ') <> ''] AS lines
    FROM csv_uploads
    WHERE regexp_full_match(file_path, 'raw/[a-z_]+/load_date=\d{4}-\d\d-\d\d/[^_./][^/]*\.csv')
),
upload_lines AS (
    SELECT *,
        [CASE WHEN cell[2] = '"' THEN replace(regexp_replace(cell, '^,"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE cell[2:] END
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?)?[^,]*')] AS fields
    FROM (SELECT file_path, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM upload_texts)
),
upload_files AS (
    SELECT t.* EXCLUDE (lines), expected, h.line AS header_line, h.fields AS header,
        greatest(len(lines) - 1, 0) AS records,
        [name FOR name IN expected
            IF name <> 'status' AND NOT coalesce(list_contains(h.fields, name), false)] AS missing
    FROM upload_texts t
    JOIN expected_headers USING (dataset)
    LEFT JOIN upload_lines h ON h.file_path = t.file_path AND h.record_no = 0
    WHERE load_date IS NOT NULL
),
-- cells holds the record's values in the order of the expected columns.
upload_records AS (
    SELECT f.* EXCLUDE (content), record_no, line, fields,
        [nullif(fields[list_position(header, name)], '') FOR name IN expected] AS cells
    FROM upload_files f JOIN upload_lines USING (file_path)
    WHERE record_no > 0
)
