SELECT dataset, business_id, faulty.line_id AS first_line_id, faulty.field_fault AS first_reason,
    arg_min(clean.line_id, clean.copy_no) AS clean_line_id, min(clean.load_date) AS clean_load_date
FROM checked_rows faulty JOIN checked_rows clean USING (dataset, business_id)
WHERE faulty.copy_no = 1 AND faulty.field_fault IS NOT NULL AND clean.field_fault IS NULL
GROUP BY ALL
