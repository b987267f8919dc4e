WITH lines AS (
    SELECT load_date,
        CASE WHEN error_reason IS NOT NULL THEN 'rejected'
            WHEN order_item_id IN (SELECT order_item_id FROM sales) THEN 'fact' ELSE 'dropped' END AS fate,
        CASE WHEN parsed_quantity > 0 AND parsed_price > 0 AND isfinite(parsed_quantity * parsed_price)
            THEN parsed_quantity * parsed_price ELSE 0 END AS amount
    FROM checked_order_items
)
SELECT load_date, count(*) AS raw_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows, count(*) FILTER (fate = 'fact') AS fact_rows,
    sum(if(fate = 'rejected', amount, 0)) AS rejected_amount, sum(if(fate = 'dropped', amount, 0)) AS dropped_amount,
    sum(if(fate = 'fact', amount, 0)) AS fact_amount
FROM lines GROUP BY load_date
