-- Seqs delivered more than once and whether the copies agree apart from arrival time.
SELECT seq, count(*) AS copies, min(received_at) AS first_at, max(received_at) AS last_at,
       count(DISTINCT (box_id, found_place, found_date, depth, height, width, collector, organizer, wearer)) = 1 AS same_content
FROM box_batch GROUP BY seq HAVING count(*) > 1
