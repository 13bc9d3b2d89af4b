WITH found AS (
  SELECT 'customer' AS table_name, 'primary_key:c_custkey' AS rule, count(*) AS n FROM customer WHERE c_custkey IN (SELECT c_custkey FROM customer GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'orders', 'primary_key:o_orderkey', count(*) FROM orders WHERE o_orderkey IN (SELECT o_orderkey FROM orders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'lineitem', 'primary_key:l_orderkey,l_linenumber', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
  UNION ALL SELECT 'customer', 'foreign_key:c_nationkey', count(*) FROM customer WHERE c_nationkey IS NOT NULL AND NOT EXISTS (FROM nation WHERE n_nationkey = c_nationkey)
  UNION ALL SELECT 'orders', 'foreign_key:o_custkey', count(*) FROM orders WHERE o_custkey IS NOT NULL AND NOT EXISTS (FROM customer WHERE c_custkey = o_custkey)
  UNION ALL SELECT 'lineitem', 'foreign_key:l_orderkey', count(*) FROM lineitem WHERE l_orderkey IS NOT NULL AND NOT EXISTS (FROM orders WHERE o_orderkey = l_orderkey)
  UNION ALL SELECT 'lineitem', 'foreign_key:l_partkey', count(*) FROM lineitem WHERE l_partkey IS NOT NULL AND NOT EXISTS (FROM part WHERE p_partkey = l_partkey)
  UNION ALL SELECT 'lineitem', 'foreign_key:l_suppkey', count(*) FROM lineitem WHERE l_suppkey IS NOT NULL AND NOT EXISTS (FROM supplier WHERE s_suppkey = l_suppkey)
  UNION ALL SELECT 'customer', 'not_null:' || name, n FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customer) ON COLUMNS(*) INTO NAME name VALUE n)
  UNION ALL SELECT 'orders', 'not_null:' || name, n FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM orders) ON COLUMNS(*) INTO NAME name VALUE n)
  UNION ALL SELECT 'lineitem', 'not_null:' || name, n FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM lineitem) ON COLUMNS(*) INTO NAME name VALUE n)
)
SELECT table_name, rule, n::bigint AS breaking FROM found
