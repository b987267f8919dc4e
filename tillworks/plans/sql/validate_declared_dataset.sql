SELECT outcome, count(*) AS row_count, count(DISTINCT l_orderkey) AS order_count
FROM (
    SELECT l_orderkey,
        CASE
            WHEN l_orderkey IS NULL THEN 'l_orderkey is null or blank'
            WHEN l_linenumber IS NULL THEN 'l_linenumber is null or blank'
            WHEN l_partkey IS NULL THEN 'l_partkey is null or blank'
            WHEN l_quantity IS NULL THEN 'l_quantity is null or blank'
            WHEN l_extendedprice IS NULL THEN 'l_extendedprice is null or blank'
            WHEN l_quantity <= 0 THEN 'l_quantity must be greater than 0'
            WHEN l_extendedprice <= 0 THEN 'l_extendedprice must be greater than 0'
            WHEN row_number() OVER (
                PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate, l_partkey, l_quantity, l_extendedprice
            ) > 1 THEN 'duplicate l_orderkey, l_linenumber'
            WHEN l_orderkey NOT IN (SELECT o_orderkey FROM orders) THEN 'invalid l_orderkey foreign key'
            WHEN l_partkey NOT IN (SELECT p_partkey FROM part) THEN 'invalid l_partkey foreign key'
            ELSE 'valid'
        END AS outcome
    FROM lineitem
)
GROUP BY outcome
