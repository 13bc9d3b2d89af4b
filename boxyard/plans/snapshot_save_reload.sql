-- Rows read back per table after saving into an empty folder.
SELECT 'worker' AS table_name, (SELECT count(*) FROM worker) AS rows, true AS written
UNION ALL SELECT 'box', (SELECT count(*) FROM box), true
UNION ALL SELECT 'product', (SELECT count(*) FROM product), true
UNION ALL SELECT 'slot', (SELECT count(*) FROM slot), true
UNION ALL SELECT 'box_product', (SELECT count(*) FROM box_product), true
UNION ALL SELECT 'box_storage', (SELECT count(*) FROM box_storage), true
