-- Boxes whose collector is no role-R worker or whose organizer is no role-O worker.
SELECT DISTINCT * FROM (
  SELECT box_id, 'collector' AS column_name, collector AS value FROM box b
    WHERE collector IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.collector AND w.role = 'R')
  UNION ALL SELECT box_id, 'organizer', organizer FROM box b
    WHERE organizer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.organizer AND w.role = 'O'))
