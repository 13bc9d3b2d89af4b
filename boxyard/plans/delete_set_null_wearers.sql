-- Boxes with wearers cleared where the worker's deletion is requested.
SELECT DISTINCT box_id, found_place, found_date, depth, height, width, collector, organizer,
  CASE WHEN wearer IN (SELECT key FROM removal_request WHERE target = 'worker') THEN NULL ELSE wearer END AS wearer
FROM box
