-- Every rejected order and order line after mending, with the rule that it still breaks.
repaired_orders AS (
    WITH mended AS (
        SELECT line_id, load_date, order_id, nullif(trim(order_date, ' '), '') AS day_text,
            nullif(translate(trim(COLUMNS(['customer_id', 'store_id']), ' '),
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        FROM checked_orders WHERE error_reason IS NOT NULL
    ),
    dated AS (
        SELECT *,
            CASE
                WHEN contains(day_text, '0000') THEN NULL
                WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day_text, '%Y-%m-%d')
                WHEN regexp_full_match(day_text, '\d{4}/\d\d/\d\d') THEN try_strptime(day_text, '%Y/%m/%d')
                WHEN regexp_full_match(day_text, '\d\d-\d\d-\d{4}') THEN try_strptime(day_text, '%d-%m-%Y')
                WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(day_text, '%Y-%m-%d %H:%M:%S')
            END::DATE AS order_date
        FROM mended
    ),
    judged AS (
        SELECT *,
            CASE
                WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id is null or blank'
                WHEN customer_id IS NULL THEN 'customer_id is null or blank'
                WHEN store_id IS NULL THEN 'store_id is null or blank'
                WHEN day_text IS NULL THEN 'order_date is null or blank'
                WHEN order_date IS NULL THEN 'order_date format invalid, expected yyyy-MM-dd'
                WHEN NOT EXISTS (FROM raw_customers c WHERE c.customer_id = d.customer_id)
                    THEN 'invalid customer_id foreign key'
                WHEN NOT EXISTS (FROM raw_stores s WHERE s.store_id = d.store_id) THEN 'invalid store_id foreign key'
            END AS fault
        FROM dated d
    )
    SELECT line_id, order_id, customer_id, store_id, order_date,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN order_id IN (SELECT order_id FROM staged_orders)
                OR row_number() OVER (PARTITION BY order_id, fault ORDER BY load_date, line_id) > 1
                THEN 'duplicate order_id' END AS error_reason
    FROM judged
),
repaired_order_items AS (
    WITH mended AS (
        SELECT line_id, load_date, order_item_id,
            nullif(translate(trim(COLUMNS(['order_id', 'product_id']), ' '),
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''),
            nullif(trim(quantity, ' '), '') AS count_text,
            nullif(trim(unit_price, ' '), '') AS price_text,
            CASE WHEN regexp_full_match(count_text, '\d+\.0+') THEN try_cast(split_part(count_text, '.', 1) AS INTEGER)
                ELSE parsed_quantity END AS units,
            CASE WHEN regexp_full_match(price_text, '\d+,\d\d?') THEN replace(price_text, ',', '.')::DOUBLE
                WHEN regexp_full_match(price_text, '\d{1,3}(,\d{3})+\.\d+') THEN replace(price_text, ',', '')::DOUBLE
                ELSE parsed_price END AS price
        FROM checked_order_items WHERE error_reason IS NOT NULL
    ),
    judged AS (
        SELECT *,
            CASE
                WHEN coalesce(trim(order_item_id, ' '), '') = '' THEN 'order_item_id is null or blank'
                WHEN order_id IS NULL THEN 'order_id is null or blank'
                WHEN product_id IS NULL THEN 'product_id is null or blank'
                WHEN count_text IS NULL THEN 'quantity is null or blank'
                WHEN price_text IS NULL THEN 'unit_price is null or blank'
                WHEN units IS NULL THEN 'invalid quantity data type'
                WHEN units <= 0 THEN 'quantity must be greater than 0'
                WHEN price IS NULL THEN 'invalid unit_price data type'
                WHEN price <= 0 THEN 'unit_price must be greater than 0'
                WHEN NOT EXISTS (FROM raw_orders o WHERE o.order_id = m.order_id) THEN 'invalid order_id foreign key'
                WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = m.product_id)
                    THEN 'invalid product_id foreign key'
            END AS fault
        FROM mended m
    )
    SELECT line_id, order_item_id, order_id, product_id, units AS quantity, price AS unit_price,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN order_item_id IN (SELECT order_item_id FROM staged_order_items)
                OR row_number() OVER (PARTITION BY order_item_id, fault ORDER BY load_date, line_id) > 1
                THEN 'duplicate order_item_id' END AS error_reason
    FROM judged
)
