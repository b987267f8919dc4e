SELECT o.order_id, o.customer_id, o.store_id, o.order_date, o.status,
    count(s.order_item_id) AS line_count, count(DISTINCT s.product_id) AS product_count,
    coalesce(sum(s.quantity), 0)::BIGINT AS units, coalesce(sum(s.sales_amount), 0) AS order_amount
FROM staged_orders o LEFT JOIN sales s USING (order_id)
GROUP BY ALL
