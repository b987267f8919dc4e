WITH due AS (
    SELECT *, unnest((SELECT list(DISTINCT load_date) FROM upload_files)) AS load_date FROM expected_headers
),
found AS (
    SELECT dataset, load_date, sum(records) AS records, count(header) AS headers,
        flatten(list(missing) FILTER (header IS NOT NULL)) AS gaps
    FROM upload_files GROUP BY ALL
),
judged AS (
    SELECT *, [name FOR name IN expected IF name <> 'status' AND (headers = 0 OR list_contains(gaps, name))] AS missing
    FROM due LEFT JOIN found USING (dataset, load_date)
),
messages AS (
    SELECT *,
        CASE WHEN records IS NULL THEN 'Path does not exist'
            WHEN len(missing) > 0 THEN 'Missing required columns: [''' || array_to_string(missing, ''', ''') || ''']'
            WHEN records = 0 THEN 'Source file is empty' END AS error_message
    FROM judged
)
SELECT dataset, load_date, if(error_message IS NULL, 'SUCCESS', 'FAILED') AS status, error_message,
    if(error_message IS NULL, records, 0)::BIGINT AS total_rows
FROM messages
