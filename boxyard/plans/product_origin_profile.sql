-- Per origin: cheeses, boxes holding one, mean intensity over distinct cheeses, unused cheeses.
WITH p AS (SELECT DISTINCT name, origin, intensity FROM product)
SELECT p.origin, count(DISTINCT p.name) AS cheeses,
       coalesce((SELECT count(DISTINCT bp.box_id) FROM box_product bp JOIN product q ON q.name = bp.product_name
                 WHERE q.origin = p.origin), 0) AS boxes,
       avg(p.intensity) AS mean_intensity,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM box_product bp WHERE bp.product_name = p.name)) AS unused
FROM p GROUP BY p.origin
