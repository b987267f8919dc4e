WITH forms AS (
    SELECT dataset, column_name, load_date,
        regexp_replace(
            if(ends_with(column_name, '_date'), regexp_replace(coalesce(value, ''), '[0-9]', '9', 'g'),
                regexp_replace(coalesce(value, ''), '[0-9]+', '9', 'g')),
            '[\p{L}\p{M}]+', 'a', 'g') AS form
    FROM raw_cells
),
shares AS (
    SELECT DISTINCT dataset, column_name, load_date, form,
        count(*) OVER (PARTITION BY dataset, column_name, load_date) AS load_rows,
        count(*) OVER (PARTITION BY dataset, column_name, load_date, form) AS form_rows,
        rank() OVER (PARTITION BY dataset, column_name ORDER BY load_date) - 1 AS earlier_rows,
        rank() OVER (PARTITION BY dataset, column_name, form ORDER BY load_date) - 1 AS earlier_form_rows
    FROM forms
),
rises AS (
    SELECT *, form_rows / load_rows AS share, earlier_form_rows / earlier_rows AS earlier_share,
        share - earlier_share AS rise
    FROM shares WHERE earlier_rows > 0
)
SELECT dataset, column_name, load_date, load_rows,
    sum(greatest(rise, 0)) OVER (PARTITION BY dataset, column_name, load_date) AS distance,
    form AS rising_form, share, earlier_share,
    rise >= 0.1 AND rise >= 2 * sqrt(1 / load_rows + 1 / earlier_rows) AS alert
FROM rises
QUALIFY row_number() OVER (PARTITION BY dataset, column_name, load_date ORDER BY rise DESC, form DESC) = 1
