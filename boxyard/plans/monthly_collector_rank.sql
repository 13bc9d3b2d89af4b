-- Dense rank of collectors within a month by distinct boxes found.
WITH c AS (SELECT date_trunc('month', found_date)::DATE AS month, collector, count(DISTINCT box_id) AS boxes
           FROM (SELECT DISTINCT * FROM box) GROUP BY 1, 2)
SELECT month, collector, boxes, (dense_rank() OVER (PARTITION BY month ORDER BY boxes DESC))::INTEGER AS rank FROM c
