-- Slots held by two or more distinct boxes.
SELECT shelf, rack, count(DISTINCT box_id) AS boxes FROM box_storage
WHERE shelf IS NOT NULL AND rack IS NOT NULL GROUP BY shelf, rack HAVING count(DISTINCT box_id) > 1
