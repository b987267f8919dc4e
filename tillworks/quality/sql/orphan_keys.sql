WITH folded AS (
    SELECT *, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (FROM child_ids ANTI JOIN parent_ids USING (relation, id) UNION ALL BY NAME FROM parent_ids)
),
suggestions AS (SELECT relation, plain, min(id) AS suggested_id FROM folded WHERE load_date IS NULL GROUP BY ALL)
SELECT relation, id AS missing_id, count(*) AS child_rows, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date, suggested_id
FROM folded LEFT JOIN suggestions USING (relation, plain)
WHERE load_date IS NOT NULL
GROUP BY ALL
