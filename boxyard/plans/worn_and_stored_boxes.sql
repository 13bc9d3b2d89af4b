-- Worn boxes that also have a storage row.
SELECT DISTINCT b.box_id, b.wearer, s.shelf, s.rack FROM box b JOIN box_storage s ON s.box_id = b.box_id
WHERE b.wearer IS NOT NULL
