-- Change rows invalid on their own, one row per (change_id, reason).
WITH c AS (SELECT DISTINCT ON (change_id) * FROM box_change)
SELECT DISTINCT change_id, reason FROM (
  SELECT change_id, 'unknown_column' AS reason FROM c WHERE column_name NOT IN
    ('box_id', 'found_place', 'found_date', 'depth', 'height', 'width', 'collector', 'organizer', 'wearer')
  UNION ALL SELECT change_id, 'unknown_box' FROM c WHERE box_id NOT IN (SELECT box_id FROM box WHERE box_id IS NOT NULL)
  UNION ALL SELECT change_id, 'null_value' FROM c WHERE new_value IS NULL AND column_name <> 'wearer'
  UNION ALL SELECT change_id, 'bad_number' FROM c WHERE column_name IN ('depth', 'height', 'width')
    AND new_value IS NOT NULL AND NOT (regexp_full_match(new_value, '[0-9]+') AND try_cast(new_value AS INTEGER) IS NOT NULL)
  UNION ALL SELECT change_id, 'too_long' FROM c WHERE (column_name = 'found_place' AND length(new_value) > 30)
    OR (column_name IN ('collector', 'organizer', 'wearer') AND length(new_value) > 15)
    OR (column_name = 'box_id' AND length(new_value) > 6)
  UNION ALL SELECT change_id, 'unknown_worker' FROM c WHERE column_name IN ('collector', 'organizer', 'wearer')
    AND new_value IS NOT NULL AND new_value NOT IN (SELECT name FROM worker WHERE name IS NOT NULL))
