WITH last_loads AS (SELECT DISTINCT load_date FROM checked_rows ORDER BY load_date DESC LIMIT 4)
SELECT order_item_id, order_id, order_year, order_month, sales_amount,
    greatest(known_on, (SELECT min(load_date) FROM last_loads)) AS added_on
FROM sales
