-- Collectors folded by case and accents with the most distinct box rows, ties kept.
WITH c AS (SELECT lower(strip_accents(collector)) AS name, count(*) AS box_count
           FROM (SELECT DISTINCT * FROM box) GROUP BY 1)
SELECT * FROM c WHERE box_count = (SELECT max(box_count) FROM c)
