-- Renames replayed in (requested_at, request_id) order against the current keys, then each accepted
-- rename followed along later accepted renames of the same row to its final key.
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) * FROM rename_request),
cur AS (SELECT 'worker' AS target, name AS key FROM worker UNION SELECT 'box', box_id FROM box
        UNION SELECT 'product', name FROM product UNION SELECT 'slot', shelf || ':' || rack FROM slot),
rr AS (SELECT r.*, row_number() OVER (ORDER BY requested_at, request_id) AS rn,
         EXISTS (SELECT 1 FROM cur WHERE cur.target = r.target AND cur.key = r.old_key) AS old0,
         EXISTS (SELECT 1 FROM cur WHERE cur.target = r.target AND cur.key = r.new_key) AS new0,
         coalesce((target = 'worker' AND length(new_key) <= 15) OR (target = 'box' AND length(new_key) <= 6)
           OR (target = 'product' AND length(new_key) <= 30)
           OR (target = 'slot' AND regexp_full_match(old_key, '[0-9]+:[0-9]+') AND regexp_full_match(new_key, '[0-9]+:[0-9]+')
               AND try_cast(split_part(old_key, ':', 1) AS INTEGER) IS NOT NULL AND try_cast(split_part(old_key, ':', 2) AS INTEGER) IS NOT NULL
               AND try_cast(split_part(new_key, ':', 1) AS INTEGER) IS NOT NULL AND try_cast(split_part(new_key, ':', 2) AS INTEGER) IS NOT NULL),
           false) AS fits
       FROM r),
walk(rn, added, removed, request_id, accepted) AS (
  SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
  UNION ALL
  SELECT q.rn,
         CASE WHEN t.ok THEN list_append(list_filter(w.added, lambda x: x <> q.target || '|' || q.old_key), q.target || '|' || q.new_key) ELSE w.added END,
         CASE WHEN t.ok THEN list_append(list_filter(w.removed, lambda x: x <> q.target || '|' || q.new_key), q.target || '|' || q.old_key) ELSE w.removed END,
         q.request_id, t.ok
  FROM walk w JOIN rr q ON q.rn = w.rn + 1,
  LATERAL (SELECT q.fits
      AND (list_contains(w.added, q.target || '|' || q.old_key) OR (q.old0 AND NOT list_contains(w.removed, q.target || '|' || q.old_key)))
      AND NOT (list_contains(w.added, q.target || '|' || q.new_key) OR (q.new0 AND NOT list_contains(w.removed, q.target || '|' || q.new_key)))
      AS ok) t),
acc AS (SELECT r.* FROM r JOIN walk USING (request_id) WHERE walk.accepted),
ev AS (SELECT target, old_key AS key, requested_at, request_id, 0 AS kind FROM acc
       UNION ALL SELECT target, new_key, requested_at, request_id, 1 FROM acc),
l AS (SELECT *, lag(kind) OVER w AS pk, lag(request_id) OVER w AS pr FROM ev
      WINDOW w AS (PARTITION BY target, key ORDER BY requested_at, request_id, kind)),
nxt AS (SELECT pr AS request_id, request_id AS nxt FROM l WHERE kind = 0 AND pk = 1),
chain(start, cur, hops) AS (
  SELECT request_id, request_id, 0 FROM acc
  UNION ALL
  SELECT c.start, n.nxt, c.hops + 1 FROM chain c JOIN nxt n ON n.request_id = c.cur),
ends AS (SELECT start, arg_max(cur, hops) AS last FROM chain GROUP BY start)
SELECT w.request_id, w.accepted, CASE WHEN w.accepted THEN a.new_key END AS final_key
FROM walk w LEFT JOIN ends e ON e.start = w.request_id LEFT JOIN r a ON a.request_id = e.last
WHERE w.request_id IS NOT NULL
