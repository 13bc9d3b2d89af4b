-- Raw counts behind the capacity rule and the strict invariant.
WITH c AS (SELECT (SELECT count(*) FROM worker) AS workers, (SELECT count(*) FROM box_storage) AS stored,
                  (SELECT count(*) FROM box) AS boxes)
SELECT workers, stored, boxes, workers + stored - boxes AS headroom, boxes < workers + stored AS strict_ok FROM c
