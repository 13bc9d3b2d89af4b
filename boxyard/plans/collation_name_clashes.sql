-- Distinct worker names sharing a case- and accent-folded form with another name.
WITH n AS (SELECT DISTINCT name, lower(strip_accents(name)) AS folded FROM worker WHERE name IS NOT NULL),
g AS (SELECT folded, count(*) AS variants FROM n GROUP BY folded HAVING count(*) > 1)
SELECT n.name, n.folded, g.variants FROM n JOIN g USING (folded)
