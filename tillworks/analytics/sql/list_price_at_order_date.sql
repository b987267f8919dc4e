WITH prices AS (
    SELECT product_id, load_date AS price_date, arg_max(parsed_price, line_id) AS list_price
    FROM checked_products WHERE field_fault IS NULL AND isfinite(parsed_price) GROUP BY ALL
)
SELECT order_item_id, s.product_id, order_date, unit_price, list_price, price_date,
    unit_price / list_price AS paid_ratio
FROM sales s ASOF LEFT JOIN prices p ON p.product_id = s.product_id AND order_date >= price_date
