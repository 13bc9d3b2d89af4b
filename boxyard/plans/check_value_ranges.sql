-- Rows whose value check is false (unknown passes).
SELECT DISTINCT * FROM (
  SELECT 'product_intensity' AS check_name, name AS row_key FROM product WHERE NOT (intensity BETWEEN 0 AND 10)
  UNION ALL SELECT 'slot_position', shelf || ':' || rack FROM slot WHERE NOT (shelf >= 0 AND rack >= 0)
  UNION ALL SELECT 'box_dimensions', box_id FROM box WHERE NOT (depth >= 0 AND height >= 0 AND width >= 0))
