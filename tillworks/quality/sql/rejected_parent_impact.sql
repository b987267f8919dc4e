SELECT missing_parent, parent_id, parent_reason, count(*) AS held_lines,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS held_amount,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM dropped_lines GROUP BY ALL
