WITH names AS (SELECT DISTINCT file_path, dataset, unnest(header) AS column_name FROM upload_files),
cell_values AS (
    SELECT n.*, r.fields[list_position(r.header, n.column_name)] AS value
    FROM names n LEFT JOIN upload_records r USING (file_path) WHERE column_name <> ''
)
SELECT dataset, column_name, count(DISTINCT file_path) AS files,
    count(*) FILTER (trim(value, ' ') <> '') AS filled,
    count(try_cast(value AS INTEGER)) FILTER (regexp_full_match(value, '\s*[+-]?\d+\s*')) AS integers,
    count(*) FILTER (
        regexp_full_match(value, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)\s*')
    ) AS numbers,
    count(try_cast(value AS DATE)) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001') AS dates,
    CASE WHEN filled = 0 THEN 'string' WHEN integers * 10 >= filled * 9 THEN 'int'
        WHEN numbers * 10 >= filled * 9 THEN 'double' WHEN dates * 10 >= filled * 9 THEN 'date'
        ELSE 'string' END AS inferred_type
FROM cell_values GROUP BY dataset, column_name
