-- Distinct worker names that wear some box and collect or organize none.
SELECT DISTINCT name FROM worker
WHERE name IN (SELECT wearer FROM box WHERE wearer IS NOT NULL)
  AND name NOT IN (SELECT collector FROM box WHERE collector IS NOT NULL
                   UNION SELECT organizer FROM box WHERE organizer IS NOT NULL)
