WITH keys AS (
  SELECT 'worker.name' AS k, name AS value FROM worker UNION ALL SELECT 'box.box_id', box_id FROM box
  UNION ALL SELECT 'product.name', name FROM product UNION ALL SELECT 'box_product.box_id', box_id FROM box_product
  UNION ALL SELECT 'box_storage.box_id', box_id FROM box_storage
), named AS (
  SELECT 'box.collector' AS k, 'worker.name' AS parent, collector AS value FROM box UNION SELECT 'box.organizer', 'worker.name', organizer FROM box
  UNION SELECT 'box.wearer', 'worker.name', wearer FROM box UNION SELECT 'box_product.box_id', 'box.box_id', box_id FROM box_product
  UNION SELECT 'box_storage.box_id', 'box.box_id', box_id FROM box_storage UNION SELECT 'box_product.product_name', 'product.name', product_name FROM box_product
), folded AS (SELECT k, value, lower(strip_accents(value)) AS f, count(*) AS n FROM keys WHERE value IS NOT NULL GROUP BY 1, 2),
alike AS (SELECT k, f, count(*) AS n FROM folded GROUP BY 1, 2)
SELECT 'key' AS kind, k AS column_name, value, a.n - 1 AS matches FROM folded JOIN alike a USING (k, f) WHERE folded.n = 1 AND a.n > 1
UNION ALL
SELECT 'reference', named.k, value, a.n FROM named JOIN alike a ON a.k = parent AND a.f = lower(strip_accents(value))
WHERE value NOT IN (SELECT value FROM keys WHERE keys.k = parent AND value IS NOT NULL)
