WITH copies AS (
    SELECT dataset, business_id, load_date, line_id, list(value ORDER BY column_no) AS content
    FROM raw_cells WHERE trim(business_id, ' ') <> '' GROUP BY ALL
),
differing AS (
    SELECT dataset, business_id, list(column_name ORDER BY column_no) AS names
    FROM (SELECT dataset, business_id, column_no, column_name FROM raw_cells GROUP BY 1, 2, 3, 4
        HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL
)
SELECT dataset, business_id, count(*) AS copies, count(DISTINCT load_date) AS loads,
    count(DISTINCT content) AS versions,
    coalesce(any_value(names), []) AS differing_columns, first(line_id ORDER BY load_date, line_id) AS first_line_id
FROM copies LEFT JOIN differing USING (dataset, business_id)
GROUP BY dataset, business_id HAVING count(*) > 1
