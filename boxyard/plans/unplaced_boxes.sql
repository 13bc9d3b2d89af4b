-- Distinct unworn box ids with no storage row.
SELECT DISTINCT box_id FROM box b
WHERE wearer IS NULL AND NOT EXISTS (SELECT 1 FROM box_storage s WHERE s.box_id = b.box_id)
