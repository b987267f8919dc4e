WITH latest AS (
    SELECT order_id,
        translate(trim(arg_max(coalesce(status, ''), copy_no), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state
    FROM checked_orders WHERE field_fault IS NULL AND parent_fault IS NULL GROUP BY order_id
)
SELECT order_year, order_month,
    sum(if(state = 'COMPLETED', sales_amount, 0)) AS completed_sales,
    sum(if(state = 'CANCELLED', sales_amount, 0)) AS cancelled_sales,
    sum(if(state = 'PENDING', sales_amount, 0)) AS pending_sales,
    sum(if(state = 'RETURNED', sales_amount, 0)) AS returned_sales,
    sum(if(state IN ('COMPLETED', 'CANCELLED', 'PENDING', 'RETURNED'), 0, sales_amount)) AS other_sales
FROM sales JOIN latest USING (order_id) GROUP BY ALL
