WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_id FROM sales),
total AS (SELECT count(DISTINCT order_id) FROM baskets),
occurrences AS (
    SELECT order_id, [product_id] AS products FROM baskets
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, (FROM total) / 1000)
    UNION ALL
    SELECT o.order_id, list_append(o.products, b.product_id)
    FROM occurrences o JOIN baskets b ON b.order_id = o.order_id AND b.product_id > o.products[-1]
    QUALIFY count(*) OVER (PARTITION BY o.products, b.product_id) >= greatest(5, (FROM total) / 1000)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count, count(*) / (FROM total) AS support
FROM occurrences GROUP BY products
