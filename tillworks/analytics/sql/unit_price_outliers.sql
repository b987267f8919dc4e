WITH priced AS (FROM sales WHERE isfinite(unit_price)),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 10
)
SELECT order_item_id, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price NOT BETWEEN median_price / 4 AND median_price * 4
