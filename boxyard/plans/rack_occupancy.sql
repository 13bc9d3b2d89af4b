-- Per rack: distinct slots, slots named by a storage row, share occupied.
WITH s AS (SELECT DISTINCT shelf, rack FROM slot),
o AS (SELECT s.*, EXISTS (SELECT 1 FROM box_storage b WHERE b.shelf = s.shelf AND b.rack = s.rack) AS held FROM s)
SELECT rack, count(*) AS slots, count(*) FILTER (WHERE held) AS occupied,
       (count(*) FILTER (WHERE held))::DOUBLE / count(*) AS occupancy FROM o GROUP BY rack
