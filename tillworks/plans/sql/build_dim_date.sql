SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day
FROM (SELECT order_date AS date FROM staged_orders GROUP BY ALL)
