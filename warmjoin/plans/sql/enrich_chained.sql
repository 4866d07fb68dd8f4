-- Line items with their order's customer.
SELECT l_orderkey, l_linenumber, l_extendedprice, o_custkey, c_mktsegment,
       CASE WHEN o_orderkey IS NULL THEN 'no_order'
            WHEN c_custkey IS NULL THEN 'no_customer'
            ELSE 'enriched' END AS outcome
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
