WITH possible AS (SELECT store_id, order_date FROM staged_orders WHERE order_date <= load_date),
days AS (SELECT order_date AS day, count(*) AS orders FROM possible GROUP BY ALL),
openings AS (SELECT day FROM days d WHERE NOT EXISTS (FROM days e WHERE d.day - e.day BETWEEN 1 AND 90)),
chain AS (SELECT *, (SELECT max(o.day) FROM openings o WHERE o.day <= days.day) AS period FROM days),
dated AS (SELECT store_id, order_date, period FROM possible JOIN chain ON day = order_date),
spans AS (
    SELECT store_id, period, count(*) AS store_orders, min(order_date) AS opened, max(order_date) AS closed
    FROM dated GROUP BY ALL
),
shares AS (
    SELECT *, store_orders / (SELECT sum(orders) FROM chain WHERE day BETWEEN opened AND closed) AS share FROM spans
),
gaps AS (
    SELECT store_id, period, order_date + 1 AS silent_from,
        lead(order_date) OVER (PARTITION BY store_id, period ORDER BY order_date) AS resumed_on
    FROM (SELECT DISTINCT * FROM dated)
)
SELECT store_id, silent_from, resumed_on, sum(orders) * share AS expected_orders,
    expected_orders > ln(store_orders * 100) AS alert
FROM gaps JOIN shares USING (store_id, period) JOIN chain USING (period)
WHERE day >= silent_from AND day < coalesce(resumed_on, DATE 'infinity')
GROUP BY store_id, silent_from, resumed_on, share, store_orders HAVING expected_orders >= 3
