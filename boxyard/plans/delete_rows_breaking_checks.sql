-- What deleting each table's rows with values out of bounds matches, is blocked by, and changes.
WITH w AS (FROM worker WHERE role NOT IN ('O', 'R')), p AS (FROM product WHERE intensity NOT BETWEEN 0 AND 10),
s AS (FROM slot WHERE shelf < 0 OR rack < 0), b AS (FROM box WHERE depth < 0 OR height < 0 OR width < 0),
n AS (
  SELECT 'worker' AS table_name, (SELECT count(*) FROM w) AS matched,
         (SELECT count(*) FROM box WHERE collector IN (SELECT name FROM w) OR organizer IN (SELECT name FROM w)) AS blocking,
         0 AS removed, (SELECT count(*) FROM box WHERE wearer IN (SELECT name FROM w)) AS cleared
  UNION ALL SELECT 'product', (SELECT count(*) FROM p), (SELECT count(*) FROM box_product WHERE product_name IN (SELECT name FROM p)), 0, 0
  UNION ALL SELECT 'slot', (SELECT count(*) FROM s), (SELECT count(*) FROM box_storage WHERE (shelf, rack) IN (SELECT (shelf, rack) FROM s)), 0, 0
  UNION ALL SELECT 'box', (SELECT count(*) FROM b), 0, (SELECT count(*) FROM box_product WHERE box_id IN (SELECT box_id FROM b))
                   + (SELECT count(*) FROM box_storage WHERE box_id IN (SELECT box_id FROM b)), 0)
SELECT table_name, matched, blocking, blocking = 0 AS deleted, if(blocking = 0, removed, 0) AS removed_children,
       if(blocking = 0, cleared, 0) AS cleared_wearers FROM n
