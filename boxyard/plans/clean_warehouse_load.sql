-- Rows that break a rule of their own or share a key, and rows left without a parent, level by level.
WITH w AS (SELECT DISTINCT * FROM worker), p AS (SELECT DISTINCT * FROM product), s AS (SELECT DISTINCT * FROM slot),
b AS (SELECT DISTINCT * FROM box), bp AS (SELECT DISTINCT * FROM box_product), bs AS (SELECT DISTINCT * FROM box_storage),
w1 AS (SELECT name, role, name IS NULL OR role IS NULL OR length(name) > 15 OR role NOT IN ('O', 'R')
              OR count(*) OVER (PARTITION BY name) > 1 AS own FROM w),
p1 AS (SELECT name, coalesce(name IS NULL OR origin IS NULL OR intensity IS NULL OR length(name) > 30 OR length(origin) > 30
              OR intensity NOT BETWEEN 0 AND 10 OR count(*) OVER (PARTITION BY name) > 1, true) AS own FROM p),
s1 AS (SELECT shelf, rack, shelf IS NULL OR rack IS NULL OR shelf < 0 OR rack < 0 AS own FROM s),
b1 AS (SELECT *, box_id IS NULL OR found_place IS NULL OR found_date IS NULL OR depth IS NULL OR height IS NULL OR width IS NULL
              OR collector IS NULL OR organizer IS NULL OR length(box_id) > 6 OR length(found_place) > 30 OR length(collector) > 15
              OR length(organizer) > 15 OR coalesce(length(wearer) > 15, false) OR depth < 0 OR height < 0 OR width < 0
              OR count(*) OVER (PARTITION BY box_id) > 1 OR (wearer IS NOT NULL AND count(*) OVER (PARTITION BY wearer) > 1)
              OR EXISTS (FROM w1 WHERE NOT own AND name = collector AND role <> 'R')
              OR EXISTS (FROM w1 WHERE NOT own AND name = organizer AND role <> 'O') AS own,
              collector NOT IN (SELECT name FROM w1 WHERE NOT own) OR organizer NOT IN (SELECT name FROM w1 WHERE NOT own)
              OR coalesce(wearer NOT IN (SELECT name FROM w1 WHERE NOT own), false) AS lost FROM b),
kept AS (SELECT box_id FROM b1 WHERE NOT own AND NOT lost),
bp1 AS (SELECT box_id, box_id IS NULL OR product_name IS NULL OR length(box_id) > 6 OR length(product_name) > 30
               OR count(*) OVER (PARTITION BY box_id) > 1 AS own,
               box_id NOT IN (FROM kept) OR product_name NOT IN (SELECT name FROM p1 WHERE NOT own) AS lost FROM bp),
bs1 AS (SELECT box_id, box_id IS NULL OR shelf IS NULL OR rack IS NULL OR length(box_id) > 6 OR shelf < 0 OR rack < 0
               OR count(*) OVER (PARTITION BY box_id) > 1 OR count(*) OVER (PARTITION BY shelf, rack) > 1 AS own,
               box_id NOT IN (FROM kept) OR NOT EXISTS (FROM s1 WHERE NOT own AND s1.shelf = bs.shelf AND s1.rack = bs.rack) AS lost FROM bs),
faults AS (
  SELECT 'worker' AS table_name, name AS row_key, own, false AS lost FROM w1 UNION ALL SELECT 'product', name, own, false FROM p1
  UNION ALL SELECT 'slot', concat_ws(':', shelf, rack), own, false FROM s1 UNION ALL SELECT 'box', box_id, own, lost FROM b1
  UNION ALL SELECT 'box_product', box_id, own, lost FROM bp1 UNION ALL SELECT 'box_storage', box_id, own, lost FROM bs1)
SELECT table_name, row_key, NOT bool_or(own) AS orphaned FROM faults WHERE own OR lost GROUP BY ALL
