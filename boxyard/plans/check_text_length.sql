-- Distinct text values longer than their declared limit.
WITH v AS (
  SELECT 'box' AS table_name, 'box_id' AS column_name, box_id AS value, 6 AS lim FROM box
  UNION ALL SELECT 'box_product', 'box_id', box_id, 6 FROM box_product
  UNION ALL SELECT 'box_storage', 'box_id', box_id, 6 FROM box_storage
  UNION ALL SELECT 'worker', 'name', name, 15 FROM worker
  UNION ALL SELECT 'box', 'collector', collector, 15 FROM box
  UNION ALL SELECT 'box', 'organizer', organizer, 15 FROM box
  UNION ALL SELECT 'box', 'wearer', wearer, 15 FROM box
  UNION ALL SELECT 'box', 'found_place', found_place, 30 FROM box
  UNION ALL SELECT 'product', 'name', name, 30 FROM product
  UNION ALL SELECT 'product', 'origin', origin, 30 FROM product
  UNION ALL SELECT 'box_product', 'product_name', product_name, 30 FROM box_product)
SELECT DISTINCT table_name, column_name, value, length(value)::INTEGER AS length FROM v WHERE length(value) > lim
