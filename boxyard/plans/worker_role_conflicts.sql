-- Worker names listed with more than one distinct role.
SELECT name, array_to_string(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), ',') AS roles, count(*) AS rows
FROM worker WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT role) > 1
