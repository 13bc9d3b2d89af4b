-- Keys held by several rows or containing NULL.
WITH k AS (
  SELECT 'worker' AS table_name, coalesce(name, 'NULL') AS key_value, name IS NULL AS has_null FROM worker
  UNION ALL SELECT 'box', coalesce(box_id, 'NULL'), box_id IS NULL FROM box
  UNION ALL SELECT 'product', coalesce(name, 'NULL'), name IS NULL FROM product
  UNION ALL SELECT 'slot', coalesce(shelf::VARCHAR, 'NULL') || ':' || coalesce(rack::VARCHAR, 'NULL'),
                   shelf IS NULL OR rack IS NULL FROM slot
  UNION ALL SELECT 'box_product', coalesce(box_id, 'NULL'), box_id IS NULL FROM box_product
  UNION ALL SELECT 'box_storage', coalesce(box_id, 'NULL'), box_id IS NULL FROM box_storage)
SELECT table_name, key_value, count(*) AS rows FROM k GROUP BY table_name, key_value
HAVING count(*) > 1 OR bool_or(has_null)
