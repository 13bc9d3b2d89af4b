-- NOT IN over all wearers, nulls included.
SELECT DISTINCT name FROM worker WHERE name NOT IN (SELECT wearer FROM box)
