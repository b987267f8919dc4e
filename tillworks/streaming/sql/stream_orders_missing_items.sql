WITH firsts AS (
    SELECT order_id, min(load_date) AS first_load_date, min(load_date) + 14 AS deadline
    FROM raw_orders WHERE trim(order_id, ' ') <> '' GROUP BY order_id
)
FROM firsts o
WHERE deadline < (SELECT max(load_date) FROM raw_orders) AND deadline < (SELECT max(load_date) FROM raw_order_items)
    AND NOT EXISTS (
        FROM raw_order_items i WHERE i.order_id = o.order_id AND i.load_date BETWEEN first_load_date - 14 AND deadline
    )
