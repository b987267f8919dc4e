WITH dated AS (SELECT *, max(load_date) OVER () - 28 AS old_date FROM checked_orders)
SELECT line_id, order_id, load_date,
    CASE WHEN load_date > old_date THEN NULL
        WHEN own_fault IS NOT NULL THEN own_fault
        WHEN (c.parent_load_date <= old_date) IS NOT TRUE THEN 'invalid customer_id foreign key'
        WHEN (s.parent_load_date <= old_date) IS NOT TRUE THEN 'invalid store_id foreign key'
        ELSE 'staged' END AS old_outcome,
    coalesce(error_reason, 'staged') AS new_outcome
FROM dated o
LEFT JOIN parent_ids c ON c.relation = 'orders.customer_id' AND c.id = o.customer_id
LEFT JOIN parent_ids s ON s.relation = 'orders.store_id' AND s.id = o.store_id
WHERE old_outcome IS DISTINCT FROM new_outcome
