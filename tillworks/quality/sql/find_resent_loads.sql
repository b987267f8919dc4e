WITH contents AS (
    SELECT DISTINCT dataset, load_date, list(value ORDER BY column_no) AS content
    FROM raw_cells GROUP BY dataset, load_date, line_id
),
origins AS (SELECT dataset, load_date, min(load_date) OVER (PARTITION BY dataset, content) AS origin FROM contents),
first_brought AS (SELECT dataset, origin, count(*) AS new_rows FROM origins WHERE origin = load_date GROUP BY ALL),
main_origins AS (
    SELECT dataset, load_date, origin AS main_origin, count(*) / min(new_rows) AS main_origin_share
    FROM origins JOIN first_brought USING (dataset, origin) WHERE origin < load_date GROUP BY dataset, load_date, origin
    QUALIFY row_number() OVER (PARTITION BY dataset, load_date ORDER BY count(*) DESC, origin DESC) = 1
)
SELECT dataset, load_date, count(*) AS distinct_rows, count(*) FILTER (origin < load_date) AS resent_rows,
    main_origin, main_origin_share, coalesce(main_origin_share > 0.5, false) AS is_resend
FROM origins LEFT JOIN main_origins USING (dataset, load_date)
GROUP BY dataset, load_date, main_origin, main_origin_share
