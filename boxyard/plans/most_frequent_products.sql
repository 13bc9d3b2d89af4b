-- Cheese names on the most distinct box_product rows, ties kept.
WITH c AS (SELECT product_name AS name, count(*) AS occurrences FROM (SELECT DISTINCT * FROM box_product) GROUP BY 1)
SELECT * FROM c WHERE occurrences = (SELECT max(occurrences) FROM c)
