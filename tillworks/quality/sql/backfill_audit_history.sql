WITH days AS (SELECT DISTINCT load_date AS run_date FROM raw_orders),
counts AS (
    SELECT run_date,
        CASE WHEN own_fault IS NOT NULL THEN own_fault
            WHEN (c.parent_load_date <= run_date) IS NOT TRUE THEN 'invalid customer_id foreign key'
            WHEN (s.parent_load_date <= run_date) IS NOT TRUE THEN 'invalid store_id foreign key' END AS reason,
        count(*) AS n
    FROM checked_orders o
    LEFT JOIN parent_ids c ON c.relation = 'orders.customer_id' AND c.id = o.customer_id
    LEFT JOIN parent_ids s ON s.relation = 'orders.store_id' AND s.id = o.store_id
    JOIN days ON o.load_date <= run_date
    GROUP BY ALL
)
SELECT run_date, sum(n)::BIGINT AS total_rows, sum(if(reason IS NULL, n, 0))::BIGINT AS valid_rows,
    sum(if(reason IS NULL, 0, n))::BIGINT AS invalid_rows,
    coalesce(string_agg(reason || ': ' || n, '; ' ORDER BY reason), '') AS invalid_reason_summary
FROM counts GROUP BY run_date
