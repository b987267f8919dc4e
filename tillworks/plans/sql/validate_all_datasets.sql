WITH counts AS (SELECT dataset, error_reason, count(*) AS n FROM checked_rows GROUP BY ALL)
SELECT dataset, (SELECT coalesce(max(load_date), current_date)::VARCHAR FROM checked_rows) AS load_date,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (error_reason IS NULL), 0)::BIGINT AS valid_rows,
    coalesce(sum(n) FILTER (error_reason IS NOT NULL), 0)::BIGINT AS invalid_rows,
    coalesce(string_agg(error_reason || ': ' || n, '; ' ORDER BY error_reason), '') AS invalid_reason_summary,
    CASE WHEN count(n) > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    CASE WHEN count(n) = 0 THEN 'Source file is empty' END AS error_message
FROM expected_headers LEFT JOIN counts USING (dataset)
GROUP BY dataset
