WITH named AS (
    SELECT dataset, load_date, file_path,
        [lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')) FOR name IN header] AS names
    FROM upload_files
),
firsts AS (
    SELECT * FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM named)
    WHERE column_name NOT IN ('', 'load_date')
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY load_date, file_path, place) = 1
),
shown AS (
    SELECT c.dataset, column_name, 1 AS present, nullif(fields[list_position(n.names, column_name)], '') AS value
    FROM upload_records r JOIN named n USING (file_path) JOIN firsts c ON c.dataset = r.dataset
)
SELECT dataset, column_name,
    (row_number() OVER (PARTITION BY dataset ORDER BY load_date, file_path, place))::INTEGER AS position,
    load_date AS added_on, count(present) AS row_count, count(present) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM firsts LEFT JOIN shown USING (dataset, column_name)
GROUP BY dataset, column_name, load_date, file_path, place
