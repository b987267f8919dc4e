WITH verdicts AS (
    SELECT line_id, [
        CASE WHEN coalesce(trim(order_item_id, ' '), '') = '' THEN 'order_item_id is null or blank' END,
        CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id is null or blank' END,
        CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'product_id is null or blank' END,
        CASE WHEN coalesce(trim(quantity, ' '), '') = '' THEN 'quantity is null or blank' END,
        CASE WHEN coalesce(trim(unit_price, ' '), '') = '' THEN 'unit_price is null or blank' END,
        CASE WHEN trim(quantity, ' ') <> '' AND parsed_quantity IS NULL THEN 'invalid quantity data type' END,
        CASE WHEN parsed_quantity <= 0 THEN 'quantity must be greater than 0' END,
        CASE WHEN trim(unit_price, ' ') <> '' AND parsed_price IS NULL THEN 'invalid unit_price data type' END,
        CASE WHEN parsed_price <= 0 THEN 'unit_price must be greater than 0' END,
        CASE WHEN trim(order_item_id, ' ') <> '' AND copy_no > 1 THEN 'duplicate order_item_id' END,
        CASE WHEN trim(order_id, ' ') <> '' AND NOT EXISTS (FROM raw_orders o WHERE o.order_id = i.order_id)
            THEN 'invalid order_id foreign key' END,
        CASE WHEN trim(product_id, ' ') <> '' AND NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id)
            THEN 'invalid product_id foreign key' END
    ] AS reasons
    FROM parsed_order_items i
)
SELECT *, rule_no = min(rule_no) OVER (PARTITION BY line_id) AS is_first
FROM (
    SELECT line_id, generate_subscripts(reasons, 1)::INTEGER AS rule_no, unnest(reasons) AS error_reason FROM verdicts
)
WHERE error_reason IS NOT NULL
