-- Catalog cheeses named by no box_product row.
SELECT DISTINCT name, origin, intensity FROM product p
WHERE NOT EXISTS (SELECT 1 FROM box_product bp WHERE bp.product_name = p.name)
