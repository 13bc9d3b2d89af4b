-- NULLs in required columns, one row per (table, column, row key).
SELECT DISTINCT * FROM (
  SELECT 'worker' AS table_name, 'name' AS column_name, name AS row_key FROM worker WHERE name IS NULL
  UNION ALL SELECT 'worker', 'role', name FROM worker WHERE role IS NULL
  UNION ALL SELECT 'box', c, box_id FROM (
    SELECT box_id, unnest([CASE WHEN box_id IS NULL THEN 'box_id' END, CASE WHEN found_place IS NULL THEN 'found_place' END,
      CASE WHEN found_date IS NULL THEN 'found_date' END, CASE WHEN depth IS NULL THEN 'depth' END,
      CASE WHEN height IS NULL THEN 'height' END, CASE WHEN width IS NULL THEN 'width' END,
      CASE WHEN collector IS NULL THEN 'collector' END, CASE WHEN organizer IS NULL THEN 'organizer' END]) AS c FROM box)
    WHERE c IS NOT NULL
  UNION ALL SELECT 'product', c, name FROM (
    SELECT name, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN origin IS NULL THEN 'origin' END,
      CASE WHEN intensity IS NULL THEN 'intensity' END]) AS c FROM product) WHERE c IS NOT NULL
  UNION ALL SELECT 'slot', c, shelf || ':' || rack FROM (
    SELECT shelf, rack, unnest([CASE WHEN shelf IS NULL THEN 'shelf' END, CASE WHEN rack IS NULL THEN 'rack' END]) AS c
    FROM slot) WHERE c IS NOT NULL
  UNION ALL SELECT 'box_product', c, box_id FROM (
    SELECT box_id, unnest([CASE WHEN box_id IS NULL THEN 'box_id' END,
      CASE WHEN product_name IS NULL THEN 'product_name' END]) AS c FROM box_product) WHERE c IS NOT NULL
  UNION ALL SELECT 'box_storage', c, box_id FROM (
    SELECT box_id, unnest([CASE WHEN box_id IS NULL THEN 'box_id' END, CASE WHEN shelf IS NULL THEN 'shelf' END,
      CASE WHEN rack IS NULL THEN 'rack' END]) AS c FROM box_storage) WHERE c IS NOT NULL
)
