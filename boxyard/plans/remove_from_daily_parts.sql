WITH rows AS (SELECT DISTINCT * FROM box), freed AS (
  SELECT DISTINCT key FROM removal_request WHERE target = 'worker' AND key IN (SELECT name FROM worker)
    AND key NOT IN (SELECT collector FROM box WHERE collector IS NOT NULL) AND key NOT IN (SELECT organizer FROM box WHERE organizer IS NOT NULL)
), marked AS (
  SELECT found_date, box_id IN (SELECT key FROM removal_request WHERE target = 'box') AS gone, coalesce(wearer IN (FROM freed), false) AS lost FROM rows
)
SELECT found_date, count(*) AS rows_before, count(*) FILTER (NOT gone) AS rows_after, count(*) FILTER (NOT gone AND lost) AS cleared,
       bool_or(gone OR lost) AS replaced
FROM marked GROUP BY 1
