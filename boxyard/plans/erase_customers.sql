WITH lines AS (
  SELECT o_custkey, count(*) AS n, count(*) FILTER (l_shipdate >= TIMESTAMP '2001-10-01') AS late
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY 1
), own AS (SELECT o_custkey, count(*) AS n FROM orders GROUP BY 1)
SELECT c_custkey, coalesce(late, 0) = 0 AS erased, coalesce(own.n, 0) AS orders, coalesce(lines.n, 0) AS lines, coalesce(late, 0) AS blocking
FROM customer LEFT JOIN own ON own.o_custkey = c_custkey LEFT JOIN lines ON lines.o_custkey = c_custkey
