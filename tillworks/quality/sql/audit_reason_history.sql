WITH entries AS (
    SELECT entry_id, record ->> 'source_path' AS source_path, record ->> 'run_timestamp' AS run_timestamp,
        record ->> 'status' AS status, record ->> 'dataset' AS dataset, record ->> 'invalid_reason_summary' AS summary
    FROM (SELECT entry_id, CASE WHEN json_valid(audit_json) THEN audit_json END AS record FROM audit_archive)
),
latest_entries AS (
    FROM entries WHERE source_path IS NOT NULL AND run_timestamp IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_path, run_timestamp ORDER BY entry_id DESC) = 1
)
SELECT dataset, left(run_timestamp, 7) AS run_month, regexp_replace(part, ': \d+$', '') AS reason,
    count(DISTINCT [source_path, run_timestamp]) AS runs, count(DISTINCT source_path) AS sources,
    max(regexp_extract(part, '\d+$')::BIGINT) AS peak_rows
FROM (SELECT *, unnest(string_split(summary, '; ')) AS part FROM latest_entries WHERE status = 'SUCCESS')
WHERE regexp_matches(part, ': \d{1,18}$')
GROUP BY ALL
