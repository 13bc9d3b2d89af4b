-- Distinct worker names used by no box role column.
SELECT DISTINCT name FROM worker w WHERE name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM box b WHERE b.collector = w.name OR b.organizer = w.name OR b.wearer = w.name)
