-- Requested keys with restricting children, counting distinct child rows.
WITH r AS (SELECT DISTINCT target, key FROM removal_request),
c AS (SELECT r.target, r.key,
  CASE r.target WHEN 'worker' THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM box) b WHERE b.collector = r.key OR b.organizer = r.key)
                WHEN 'product' THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM box_product) p WHERE p.product_name = r.key)
                WHEN 'slot' THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM box_storage) s WHERE s.shelf || ':' || s.rack = r.key)
                ELSE 0 END AS children FROM r)
SELECT target, key, children FROM c WHERE children > 0
