WITH entries AS (
    SELECT entry_id, record ->> 'source_path' AS source_path, record ->> 'run_timestamp' AS run_timestamp,
        record ->> 'status' AS status, record
    FROM (SELECT entry_id, CASE WHEN json_valid(audit_json) THEN audit_json END AS record FROM audit_archive)
),
latest_entries AS (
    FROM entries WHERE source_path IS NOT NULL AND run_timestamp IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_path, run_timestamp ORDER BY entry_id DESC) = 1
),
marked AS (
    SELECT *, max(run_timestamp) FILTER (status = 'SUCCESS') OVER (PARTITION BY source_path) AS last_success
    FROM latest_entries
)
SELECT source_path, count(*) AS runs, count(*) FILTER (status <> 'SUCCESS') AS failed_runs,
    max(run_timestamp) AS last_run, arg_max(status, run_timestamp) AS last_status,
    arg_max(record, run_timestamp) ->> 'error_message' AS last_error, last_success,
    try_cast(max(record) FILTER (run_timestamp = last_success) ->> 'valid_rows' AS BIGINT) AS valid_rows,
    try_cast(max(record) FILTER (run_timestamp = last_success) ->> 'invalid_rows' AS BIGINT) AS invalid_rows,
    count(*) FILTER (last_success IS NULL OR run_timestamp > last_success) AS failing_streak
FROM marked GROUP BY source_path, last_success
