SELECT relation, id AS parent_id, parent_load_date, count(*) AS waiting_rows,
    max(parent_load_date - load_date)::INTEGER AS max_wait_days
FROM child_ids JOIN parent_ids USING (relation, id)
WHERE load_date < parent_load_date
GROUP BY ALL
