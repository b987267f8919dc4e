WITH centred AS (
    SELECT category, product_id, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sales WHERE isfinite(unit_price)
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY min(unit_price) OVER product < max(unit_price) OVER product
)
SELECT category, count(DISTINCT product_id) AS product_count, count(*) AS line_count,
    if(abs(sum(x * y) / sum(x * x)) < 1e-9, 0, sum(x * y) / sum(x * x)) AS elasticity
FROM centred GROUP BY category
