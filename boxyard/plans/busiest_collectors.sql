-- Collectors with the highest number of distinct box rows, ties kept.
WITH c AS (SELECT collector AS name, count(*) AS box_count FROM (SELECT DISTINCT * FROM box) GROUP BY collector)
SELECT * FROM c WHERE box_count = (SELECT max(box_count) FROM c)
