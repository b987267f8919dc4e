SELECT window_start, window_start + 28 AS window_end, CASE WHEN trim(store_id, ' ') <> '' THEN store_id END AS store_id,
    count(*) AS total_rows, count(field_fault) AS faulty_rows, count(field_fault) / count(*) AS fault_rate
FROM (SELECT *, date_trunc('week', load_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM checked_orders)
GROUP BY 1, 2, 3
