-- i-th unplaced box by id paired with the i-th free slot by (rack, shelf).
WITH u AS (SELECT box_id, row_number() OVER (ORDER BY box_id) AS i FROM (
    SELECT DISTINCT box_id FROM box b WHERE wearer IS NULL
    AND NOT EXISTS (SELECT 1 FROM box_storage s WHERE s.box_id = b.box_id))),
f AS (SELECT shelf, rack, row_number() OVER (ORDER BY rack, shelf) AS i FROM (
    SELECT DISTINCT shelf, rack FROM slot s WHERE shelf >= 0 AND rack >= 0
    AND NOT EXISTS (SELECT 1 FROM box_storage b WHERE b.shelf = s.shelf AND b.rack = s.rack)))
SELECT u.box_id, f.shelf, f.rack FROM u JOIN f ON u.i = f.i
