WITH commonest AS (
    SELECT dataset, column_name, value AS top_value, count(*) AS top_count
    FROM raw_cells WHERE value IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT dataset, column_name, count(line_id) AS row_count, count(line_id) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length, top_value, top_count
FROM (SELECT dataset, unnest(expected) AS column_name FROM expected_headers)
LEFT JOIN raw_cells USING (dataset, column_name)
LEFT JOIN commonest USING (dataset, column_name)
GROUP BY ALL
