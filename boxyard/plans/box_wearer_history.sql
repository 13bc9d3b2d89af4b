-- Wearer intervals per box from the starting wearer and the ordered wearer changes.
WITH b AS (SELECT DISTINCT box_id, wearer FROM box),
e AS (SELECT box_id, NULL::TIMESTAMP AS ts, NULL::BIGINT AS change_id, wearer FROM b
      UNION ALL SELECT box_id, changed_at, change_id, new_value FROM (SELECT DISTINCT ON (change_id) * FROM box_change)
      WHERE column_name = 'wearer' AND box_id IN (SELECT box_id FROM b)),
s AS (SELECT *, lag(wearer) OVER w AS prev, row_number() OVER w AS n FROM e
      WINDOW w AS (PARTITION BY box_id ORDER BY ts NULLS FIRST, change_id NULLS FIRST)),
k AS (SELECT *, lead(ts) OVER (PARTITION BY box_id ORDER BY ts NULLS FIRST, change_id NULLS FIRST) AS valid_to
      FROM s WHERE n = 1 OR wearer IS DISTINCT FROM prev)
SELECT box_id, wearer, ts AS valid_from, valid_to FROM k
WHERE wearer IS NOT NULL AND (ts IS NULL OR ts IS DISTINCT FROM valid_to)
