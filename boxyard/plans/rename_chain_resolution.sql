-- Rename chains: walk each target's requests in order with a list of (original, current key, hops).
WITH RECURSIVE r AS (
  SELECT target, old_key, new_key, row_number() OVER (PARTITION BY target ORDER BY requested_at, request_id) AS n
  FROM (SELECT DISTINCT ON (request_id) * FROM rename_request)),
walk(target, n, s) AS (
  SELECT DISTINCT target, 0::BIGINT, []::STRUCT(o VARCHAR, k VARCHAR, h INTEGER)[] FROM r
  UNION ALL
  SELECT w.target, r.n, CASE
    WHEN list_contains(list_transform(s, lambda x: x.k), old_key)
    THEN list_transform(s, lambda x: CASE WHEN x.k = old_key THEN {'o': x.o, 'k': new_key, 'h': x.h + 1} ELSE x END)
    ELSE list_append(list_filter(s, lambda x: x.o <> old_key), {'o': old_key, 'k': new_key, 'h': 1}) END
  FROM walk w JOIN r ON r.target = w.target AND r.n = w.n + 1)
SELECT target, e.o AS original_key, e.k AS final_key, e.h AS hops
FROM (SELECT target, unnest(arg_max(s, n)) AS e FROM walk GROUP BY target)
