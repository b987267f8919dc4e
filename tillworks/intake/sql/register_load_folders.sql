SELECT dataset, load_date, count(*) AS files, sum(strlen(content))::BIGINT AS bytes, sum(records)::BIGINT AS records
FROM upload_files GROUP BY ALL
