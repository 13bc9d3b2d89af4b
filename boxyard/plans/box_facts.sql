WITH cheese AS (
  SELECT box_id, product_name, origin, intensity
  FROM (SELECT DISTINCT * FROM box_product) LEFT JOIN product ON name = product_name
  QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY intensity DESC NULLS LAST, product_name) = 1
), stored AS (SELECT DISTINCT ON (box_id) * FROM box_storage), boxes AS (SELECT DISTINCT ON (box_id) * FROM box)
SELECT b.*, CASE WHEN wearer IS NOT NULL AND s.box_id IS NOT NULL THEN 'both' WHEN wearer IS NOT NULL THEN 'worn'
                 WHEN s.box_id IS NOT NULL THEN 'stored' ELSE 'neither' END AS status,
       shelf, rack, product_name, origin, intensity
FROM boxes b LEFT JOIN stored s ON s.box_id = b.box_id LEFT JOIN cheese c ON c.box_id = b.box_id
