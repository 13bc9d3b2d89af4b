-- Per collector, its most frequent organizers, ties kept.
WITH c AS (SELECT collector, organizer, count(*) AS boxes FROM (SELECT DISTINCT * FROM box) GROUP BY 1, 2)
SELECT collector, organizer, boxes FROM c
WHERE boxes = (SELECT max(boxes) FROM c c2 WHERE c2.collector IS NOT DISTINCT FROM c.collector)
