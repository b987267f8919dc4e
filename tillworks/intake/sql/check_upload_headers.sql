SELECT file_path, dataset, missing AS missing_columns,
    [name FOR name IN coalesce(header, []) IF name <> '' AND NOT list_contains(expected, name)] AS extra_columns,
    records,
    CASE WHEN len(missing) > 0 THEN 'missing columns' WHEN records = 0 THEN 'empty'
        WHEN places <> list_sort(places) THEN 'reordered' ELSE 'ok' END AS verdict
FROM (
    SELECT *, [list_position(header, name) FOR name IN expected IF list_contains(header, name)] AS places
    FROM upload_files
)
