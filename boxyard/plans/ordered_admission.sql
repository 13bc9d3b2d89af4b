-- Row-at-a-time insert in seq order: a recursive walk carrying the ids and wearers taken so far.
WITH RECURSIVE b AS (SELECT * FROM box_batch QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
w AS (SELECT name, bool_or(role = 'R') AS has_r, bool_or(role = 'O') AS has_o FROM worker WHERE name IS NOT NULL GROUP BY name),
h AS (SELECT (SELECT count(*) FROM worker) + (SELECT count(*) FROM box_storage) - (SELECT count(*) FROM box) AS headroom),
c AS (
  SELECT b.seq, b.box_id, b.wearer, row_number() OVER (ORDER BY b.seq) AS rn
  FROM b LEFT JOIN w c ON c.name = b.collector LEFT JOIN w o ON o.name = b.organizer LEFT JOIN w x ON x.name = b.wearer
  WHERE b.seq IS NOT NULL AND b.box_id IS NOT NULL AND b.found_place IS NOT NULL AND b.found_date IS NOT NULL
    AND b.depth IS NOT NULL AND b.height IS NOT NULL AND b.width IS NOT NULL AND b.collector IS NOT NULL
    AND b.organizer IS NOT NULL AND b.received_at IS NOT NULL
    AND length(b.box_id) <= 6 AND length(b.found_place) <= 30 AND length(b.collector) <= 15
    AND length(b.organizer) <= 15 AND (b.wearer IS NULL OR length(b.wearer) <= 15)
    AND regexp_full_match(b.found_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(b.found_date, '%Y-%m-%d') IS NOT NULL
    AND b.depth >= 0 AND b.height >= 0 AND b.width >= 0
    AND c.name IS NOT NULL AND o.name IS NOT NULL AND (b.wearer IS NULL OR x.name IS NOT NULL) AND c.has_r AND o.has_o
    AND b.box_id NOT IN (SELECT box_id FROM box WHERE box_id IS NOT NULL)
    AND (b.wearer IS NULL OR b.wearer NOT IN (SELECT wearer FROM box WHERE wearer IS NOT NULL))),
walk(rn, ids, wearers, n, seq, ok) AS (
  SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], 0::BIGINT, NULL::BIGINT, NULL::BOOLEAN
  UNION ALL
  SELECT c.rn, CASE WHEN t.ok THEN list_append(w.ids, c.box_id) ELSE w.ids END,
         CASE WHEN t.ok AND c.wearer IS NOT NULL THEN list_append(w.wearers, c.wearer) ELSE w.wearers END,
         w.n + CASE WHEN t.ok THEN 1 ELSE 0 END, c.seq, t.ok
  FROM walk w JOIN c ON c.rn = w.rn + 1,
  LATERAL (SELECT NOT list_contains(w.ids, c.box_id)
                  AND (c.wearer IS NULL OR NOT list_contains(w.wearers, c.wearer))
                  AND w.n < (SELECT headroom FROM h) AS ok) t)
SELECT s.seq, coalesce(k.ok, false) AS accepted
FROM (SELECT DISTINCT seq FROM box_batch) s LEFT JOIN (SELECT seq, ok FROM walk WHERE seq IS NOT NULL) k ON k.seq = s.seq
