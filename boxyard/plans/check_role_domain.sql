-- Worker roles outside the closed set.
SELECT DISTINCT name, role FROM worker WHERE role IS NOT NULL AND role NOT IN ('O', 'R')
