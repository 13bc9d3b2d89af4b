-- Boxes with worker renames (latest per old key, not chained) in all three role columns.
WITH m AS (SELECT old_key, arg_max(new_key, (requested_at, request_id)) AS new_key FROM rename_request
           WHERE target = 'worker' GROUP BY old_key)
SELECT b.box_id, b.found_place, b.found_date, b.depth, b.height, b.width,
       coalesce(c.new_key, b.collector) AS collector, coalesce(o.new_key, b.organizer) AS organizer,
       coalesce(w.new_key, b.wearer) AS wearer
FROM (SELECT DISTINCT * FROM box) b LEFT JOIN m c ON c.old_key = b.collector LEFT JOIN m o ON o.old_key = b.organizer
LEFT JOIN m w ON w.old_key = b.wearer
