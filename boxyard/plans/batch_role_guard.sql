-- Batch rows whose known collector has no R row or known organizer no O row.
WITH b AS (SELECT * FROM box_batch QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1)
SELECT DISTINCT * FROM (
  SELECT seq, 'collector' AS column_name, collector AS value FROM b
  WHERE collector IN (SELECT name FROM worker)
    AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.collector AND w.role = 'R')
  UNION ALL
  SELECT seq, 'organizer', organizer FROM b
  WHERE organizer IN (SELECT name FROM worker)
    AND NOT EXISTS (SELECT 1 FROM worker w WHERE w.name = b.organizer AND w.role = 'O'))
