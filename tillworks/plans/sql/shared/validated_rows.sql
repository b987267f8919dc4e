-- Per dataset: parsed_* has the raw text, its parsed values and the row's number among the copies of its id;
-- checked_* adds field_fault and error_reason; staged_* has the valid rows, typed.
parsed_customers AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, load_date)), ''), load_date,
        CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
            THEN try_cast(signup_date AS DATE) END AS parsed_date,
        row_number() OVER (PARTITION BY customer_id ORDER BY load_date, line_id) AS copy_no
    FROM raw_customers
),
parsed_products AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, load_date)), ''), load_date,
        CASE WHEN regexp_full_match(price, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)\s*')
            THEN try_cast(regexp_replace(price, '(?i)([\d.])[df]\s*$', '\1') AS DOUBLE) END AS parsed_price,
        row_number() OVER (PARTITION BY product_id ORDER BY load_date, line_id) AS copy_no
    FROM raw_products
),
parsed_stores AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, load_date)), ''), load_date,
        row_number() OVER (PARTITION BY store_id ORDER BY load_date, line_id) AS copy_no
    FROM raw_stores
),
parsed_orders AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, load_date)), ''), load_date,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS parsed_date,
        row_number() OVER (PARTITION BY order_id ORDER BY load_date, line_id) AS copy_no
    FROM raw_orders
),
parsed_order_items AS (
    SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id, load_date)), ''), load_date,
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*')
            THEN try_cast(quantity AS INTEGER) END AS parsed_quantity,
        CASE WHEN regexp_full_match(unit_price, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)\s*')
            THEN try_cast(regexp_replace(unit_price, '(?i)([\d.])[df]\s*$', '\1') AS DOUBLE) END AS parsed_price,
        row_number() OVER (PARTITION BY order_item_id ORDER BY load_date, line_id) AS copy_no
    FROM raw_order_items
),
checked_customers AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'customer_id is null or blank'
            WHEN coalesce(trim(customer_name, ' '), '') = '' THEN 'customer_name is null or blank'
            WHEN coalesce(trim(signup_date, ' '), '') = '' THEN 'signup_date is null or blank'
            WHEN parsed_date IS NULL THEN 'signup_date format invalid, expected yyyy-MM-dd'
        END AS field_fault,
        coalesce(field_fault, CASE WHEN copy_no > 1 THEN 'duplicate customer_id' END) AS error_reason
    FROM parsed_customers
),
checked_products AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'product_id is null'
            WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'product_name is null'
            WHEN coalesce(trim(price, ' '), '') = '' THEN 'price is null'
            WHEN parsed_price IS NULL THEN 'invalid price data type'
            WHEN parsed_price <= 0 THEN 'price must be > 0'
        END AS field_fault,
        coalesce(field_fault, CASE WHEN copy_no > 1 THEN 'duplicate product_id' END) AS error_reason
    FROM parsed_products
),
checked_stores AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(store_id, ' '), '') = '' THEN 'store_id is null or blank'
            WHEN coalesce(trim(store_name, ' '), '') = '' THEN 'store_name is null or blank'
            WHEN coalesce(trim(region, ' '), '') = '' THEN 'region is null or blank'
        END AS field_fault,
        coalesce(field_fault, CASE WHEN copy_no > 1 THEN 'duplicate store_id' END) AS error_reason
    FROM parsed_stores
),
probed_orders AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id is null or blank'
            WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'customer_id is null or blank'
            WHEN coalesce(trim(store_id, ' '), '') = '' THEN 'store_id is null or blank'
            WHEN coalesce(trim(order_date, ' '), '') = '' THEN 'order_date is null or blank'
            WHEN parsed_date IS NULL THEN 'order_date format invalid, expected yyyy-MM-dd'
        END AS field_fault,
        CASE
            WHEN NOT EXISTS (FROM raw_customers c WHERE c.customer_id = o.customer_id)
                THEN 'invalid customer_id foreign key'
            WHEN NOT EXISTS (FROM raw_stores s WHERE s.store_id = o.store_id) THEN 'invalid store_id foreign key'
        END AS parent_fault,
        coalesce(field_fault, CASE WHEN copy_no > 1 THEN 'duplicate order_id' END) AS own_fault
    FROM parsed_orders o
),
checked_orders AS (SELECT *, coalesce(own_fault, parent_fault) AS error_reason FROM probed_orders),
checked_order_items AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(order_item_id, ' '), '') = '' THEN 'order_item_id is null or blank'
            WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id is null or blank'
            WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'product_id is null or blank'
            WHEN coalesce(trim(quantity, ' '), '') = '' THEN 'quantity is null or blank'
            WHEN coalesce(trim(unit_price, ' '), '') = '' THEN 'unit_price is null or blank'
            WHEN parsed_quantity IS NULL THEN 'invalid quantity data type'
            WHEN parsed_quantity <= 0 THEN 'quantity must be greater than 0'
            WHEN parsed_price IS NULL THEN 'invalid unit_price data type'
            WHEN parsed_price <= 0 THEN 'unit_price must be greater than 0'
        END AS field_fault,
        CASE
            WHEN field_fault IS NOT NULL THEN field_fault
            WHEN copy_no > 1 THEN 'duplicate order_item_id'
            WHEN NOT EXISTS (FROM raw_orders o WHERE o.order_id = i.order_id) THEN 'invalid order_id foreign key'
            WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id)
                THEN 'invalid product_id foreign key'
        END AS error_reason
    FROM parsed_order_items i
),
checked_rows AS (
    SELECT 'customers' AS dataset, line_id, load_date, customer_id AS business_id, copy_no, field_fault, error_reason
    FROM checked_customers
    UNION ALL SELECT 'products', line_id, load_date, product_id, copy_no, field_fault, error_reason
    FROM checked_products
    UNION ALL SELECT 'stores', line_id, load_date, store_id, copy_no, field_fault, error_reason FROM checked_stores
    UNION ALL SELECT 'orders', line_id, load_date, order_id, copy_no, field_fault, error_reason FROM checked_orders
    UNION ALL SELECT 'order_items', line_id, load_date, order_item_id, copy_no, field_fault, error_reason
    FROM checked_order_items
),
staged_customers AS (SELECT * REPLACE (parsed_date AS signup_date) FROM checked_customers WHERE error_reason IS NULL),
staged_products AS (SELECT * REPLACE (parsed_price AS price) FROM checked_products WHERE error_reason IS NULL),
staged_stores AS (SELECT * FROM checked_stores WHERE error_reason IS NULL),
staged_orders AS (SELECT * REPLACE (parsed_date AS order_date) FROM checked_orders WHERE error_reason IS NULL),
staged_order_items AS (
    SELECT * REPLACE (parsed_quantity AS quantity, parsed_price AS unit_price)
    FROM checked_order_items WHERE error_reason IS NULL
),
sales AS (
    SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.store_id, o.order_date,
        year(o.order_date)::INTEGER AS order_year, month(o.order_date)::INTEGER AS order_month,
        i.quantity, i.unit_price, i.quantity * i.unit_price AS sales_amount, p.product_name, p.category,
        c.customer_name, NULL::VARCHAR AS customer_region, s.store_name, s.region AS store_region, i.load_date,
        greatest(i.load_date, o.load_date) AS matched_on,
        greatest(i.load_date, o.load_date, p.load_date, c.load_date, s.load_date) AS known_on
    FROM staged_order_items i
    JOIN staged_orders o USING (order_id)
    JOIN staged_products p USING (product_id)
    JOIN staged_customers c USING (customer_id)
    JOIN staged_stores s USING (store_id)
),
-- The staged lines that are not among the sales, each with its first parent that isn't staged.
dropped_lines AS (
    SELECT d.*, parent[1] AS missing_parent, parent[2] AS parent_id, r.error_reason AS parent_reason
    FROM (
        SELECT i.order_item_id, i.load_date, i.quantity * i.unit_price AS amount,
            CASE WHEN o.order_id IS NULL THEN ['order', i.order_id]
                WHEN i.product_id NOT IN (SELECT product_id FROM staged_products) THEN ['product', i.product_id]
                WHEN o.customer_id NOT IN (SELECT customer_id FROM staged_customers) THEN ['customer', o.customer_id]
                ELSE ['store', o.store_id] END AS parent
        FROM staged_order_items i LEFT JOIN staged_orders o ON o.order_id = i.order_id
        WHERE i.order_item_id NOT IN (SELECT order_item_id FROM sales)
    ) d JOIN checked_rows r ON dataset = parent[1] || 's' AND business_id = parent[2] AND copy_no = 1
),
-- The filled ids on the two sides of each foreign key.
child_ids AS (
    SELECT * FROM (
        SELECT 'orders.customer_id' AS relation, customer_id AS id, load_date FROM raw_orders
        UNION ALL SELECT 'orders.store_id', store_id, load_date FROM raw_orders
        UNION ALL SELECT 'order_items.order_id', order_id, load_date FROM raw_order_items
        UNION ALL SELECT 'order_items.product_id', product_id, load_date FROM raw_order_items
    ) WHERE trim(id, ' ') <> ''
),
parent_ids AS (
    SELECT relation, id, min(load_date) AS parent_load_date FROM (
        SELECT 'orders.customer_id' AS relation, customer_id AS id, load_date FROM raw_customers
        UNION ALL SELECT 'orders.store_id', store_id, load_date FROM raw_stores
        UNION ALL SELECT 'order_items.order_id', order_id, load_date FROM raw_orders
        UNION ALL SELECT 'order_items.product_id', product_id, load_date FROM raw_products
    ) WHERE trim(id, ' ') <> '' GROUP BY ALL
),
-- Every CSV field of every raw row.
raw_cells AS (
    SELECT dataset, line_id, load_date, cells[1] AS business_id, generate_subscripts(cells, 1) AS column_no,
        unnest(names) AS column_name, nullif(unnest(cells), '') AS value
    FROM (
        SELECT 'customers' AS dataset, line_id, load_date,
            [customer_id, customer_name, city, state, signup_date] AS cells,
            ['customer_id', 'customer_name', 'city', 'state', 'signup_date'] AS names FROM raw_customers
        UNION ALL SELECT 'products', line_id, load_date, [product_id, product_name, category, price],
            ['product_id', 'product_name', 'category', 'price'] FROM raw_products
        UNION ALL SELECT 'stores', line_id, load_date, [store_id, store_name, city, state, region],
            ['store_id', 'store_name', 'city', 'state', 'region'] FROM raw_stores
        UNION ALL SELECT 'orders', line_id, load_date, [order_id, customer_id, store_id, order_date, status],
            ['order_id', 'customer_id', 'store_id', 'order_date', 'status'] FROM raw_orders
        UNION ALL SELECT 'order_items', line_id, load_date, [order_item_id, order_id, product_id, quantity, unit_price],
            ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'] FROM raw_order_items
    )
)
