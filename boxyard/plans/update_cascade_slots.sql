-- Storage rows with valid slot moves (latest per old pair, not chained) applied to both coordinates.
WITH r AS (SELECT * FROM rename_request WHERE target = 'slot' AND regexp_full_match(old_key, '[0-9]+:[0-9]+')
           AND regexp_full_match(new_key, '[0-9]+:[0-9]+')),
p AS (SELECT try_cast(split_part(old_key, ':', 1) AS INTEGER) AS os, try_cast(split_part(old_key, ':', 2) AS INTEGER) AS orr,
             try_cast(split_part(new_key, ':', 1) AS INTEGER) AS ns, try_cast(split_part(new_key, ':', 2) AS INTEGER) AS nr,
             requested_at, request_id FROM r),
m AS (SELECT os, orr, arg_max(ns, (requested_at, request_id)) AS ns, arg_max(nr, (requested_at, request_id)) AS nr
      FROM p WHERE os IS NOT NULL AND orr IS NOT NULL AND ns IS NOT NULL AND nr IS NOT NULL GROUP BY os, orr)
SELECT b.box_id, CASE WHEN m.os IS NULL THEN b.shelf ELSE m.ns END AS shelf,
       CASE WHEN m.os IS NULL THEN b.rack ELSE m.nr END AS rack
FROM (SELECT DISTINCT * FROM box_storage) b LEFT JOIN m ON m.os = b.shelf AND m.orr = b.rack
