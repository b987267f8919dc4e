SELECT dataset, load_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS characters
FROM (SELECT dataset, load_date, unnest(expected) AS column_name, unnest(cells) AS value FROM upload_records)
GROUP BY ALL
