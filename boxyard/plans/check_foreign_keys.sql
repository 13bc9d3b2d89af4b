-- References with no parent row of equal value.
SELECT DISTINCT * FROM (
  SELECT 'box.collector' AS child, collector AS value FROM box b
    WHERE collector IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.collector)
  UNION ALL SELECT 'box.organizer', organizer FROM box b
    WHERE organizer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.organizer)
  UNION ALL SELECT 'box.wearer', wearer FROM box b
    WHERE wearer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.wearer)
  UNION ALL SELECT 'box_product.box_id', box_id FROM box_product c
    WHERE box_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM box b WHERE b.box_id = c.box_id)
  UNION ALL SELECT 'box_product.product_name', product_name FROM box_product c
    WHERE product_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.name = c.product_name)
  UNION ALL SELECT 'box_storage.box_id', box_id FROM box_storage c
    WHERE box_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM box b WHERE b.box_id = c.box_id)
  UNION ALL SELECT 'box_storage.shelf,rack', shelf || ':' || rack FROM box_storage c
    WHERE shelf IS NOT NULL AND rack IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM slot s WHERE s.shelf = c.shelf AND s.rack = c.rack))
