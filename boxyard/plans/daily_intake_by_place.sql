-- Distinct boxes per found date and normalised place.
SELECT found_date, lower(regexp_replace(regexp_replace(found_place, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS place,
       count(DISTINCT box_id) AS boxes
FROM (SELECT DISTINCT * FROM box) WHERE found_place IS NOT NULL GROUP BY 1, 2
