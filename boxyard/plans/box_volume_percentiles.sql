-- Exact discrete percentiles of volume per organizer: smallest v with share of rows <= v at least p.
WITH b AS (SELECT organizer, depth::BIGINT * height * width AS v FROM (SELECT DISTINCT * FROM box)
           WHERE depth >= 0 AND height >= 0 AND width >= 0),
r AS (SELECT organizer, v, count(*) OVER (PARTITION BY organizer ORDER BY v RANGE UNBOUNDED PRECEDING) AS run,
             count(*) OVER (PARTITION BY organizer) AS n FROM b)
SELECT organizer, max(n) AS boxes,
       min(v) FILTER (WHERE run * 100 >= n * 50) AS p50,
       min(v) FILTER (WHERE run * 100 >= n * 90) AS p90,
       min(v) FILTER (WHERE run * 100 >= n * 99) AS p99
FROM r GROUP BY organizer
