-- Distinct (box, cheese) pairs per collector and intensity.
SELECT b.collector, p.intensity, count(DISTINCT (bp.box_id, bp.product_name)) AS boxes
FROM (SELECT DISTINCT * FROM box) b JOIN box_product bp ON bp.box_id = b.box_id
JOIN (SELECT DISTINCT * FROM product) p ON p.name = bp.product_name
GROUP BY 1, 2
