-- A customer is looked up in the first year with an order and cached afterwards.
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment,
       CASE WHEN c_custkey IS NULL THEN 'failed'
            WHEN rank() OVER (PARTITION BY o_custkey ORDER BY year(o_orderdate) NULLS LAST) = 1
            THEN 'lookup' ELSE 'cache' END AS via
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
