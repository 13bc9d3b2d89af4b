-- Outcome of each removal request judged alone, and the child rows it removes or clears.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, target, key FROM removal_request),
i AS (SELECT request_id,
  CASE target WHEN 'worker' THEN (SELECT count(*) FROM worker WHERE name = r.key)
              WHEN 'box' THEN (SELECT count(*) FROM box WHERE box_id = r.key)
              WHEN 'product' THEN (SELECT count(*) FROM product WHERE name = r.key)
              WHEN 'slot' THEN (SELECT count(*) FROM slot WHERE shelf || ':' || rack = r.key) ELSE 0 END AS parents,
  CASE WHEN target = 'box' THEN (SELECT count(*) FROM box_product WHERE box_id = r.key)
                              + (SELECT count(*) FROM box_storage WHERE box_id = r.key)
       WHEN target = 'worker' THEN (SELECT count(*) FROM box WHERE wearer = r.key) ELSE 0 END AS touched,
  CASE target WHEN 'worker' THEN (SELECT count(*) FROM box WHERE collector = r.key OR organizer = r.key)
              WHEN 'product' THEN (SELECT count(*) FROM box_product WHERE product_name = r.key)
              WHEN 'slot' THEN (SELECT count(*) FROM box_storage WHERE shelf || ':' || rack = r.key) ELSE 0 END
    AS blocking
FROM r)
SELECT request_id, CASE WHEN parents = 0 THEN 'unknown' WHEN blocking > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN parents > 0 AND blocking = 0 THEN touched ELSE 0 END AS cascaded
FROM i
