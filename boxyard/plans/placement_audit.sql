-- Count of boxes neither worn nor stored.
WITH u AS (SELECT DISTINCT box_id FROM box b WHERE wearer IS NULL
           AND NOT EXISTS (SELECT 1 FROM box_storage s WHERE s.box_id = b.box_id))
SELECT count(*) AS unplaced, count(*) = 0 AS all_placed FROM u
