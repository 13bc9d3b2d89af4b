-- Per normalised place: boxes with a catalog cheese, mean and strongest intensity over distinct (box, cheese) pairs.
WITH b AS (SELECT DISTINCT box_id, found_place FROM box),
j AS (SELECT DISTINCT b.box_id, bp.product_name, p.intensity,
             lower(regexp_replace(regexp_replace(b.found_place, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS place
      FROM b JOIN box_product bp ON bp.box_id = b.box_id JOIN product p ON p.name = bp.product_name
      WHERE b.found_place IS NOT NULL)
SELECT place, count(DISTINCT box_id) AS boxes, avg(intensity) AS mean_intensity, max(intensity) AS max_intensity
FROM j GROUP BY place
