SELECT store_id, count(*) AS order_count, count(*) FILTER (lag > 7) AS late_orders,
    count(*) FILTER (lag < 0) AS future_orders, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM (SELECT store_id, (load_date - order_date)::INTEGER AS lag FROM staged_orders)
GROUP BY store_id
