-- Each event takes one place while room is left; released storage rows take one in any case.
WITH wear AS (
  SELECT box_id, NULL::TIMESTAMP AS moment, -1 AS id, any_value(wearer) AS wearer FROM box GROUP BY box_id
  UNION ALL SELECT box_id, changed_at, change_id, new_value FROM (SELECT DISTINCT ON (change_id) * FROM box_change)
  WHERE column_name = 'wearer' AND box_id IN (SELECT box_id FROM box)),
steps AS (SELECT *, lag(wearer) OVER (PARTITION BY box_id ORDER BY moment NULLS FIRST, id) AS before FROM wear),
worn AS (SELECT box_id, min((moment, id)) AS first FROM steps WHERE moment IS NOT NULL AND before IS NULL AND wearer IS NOT NULL GROUP BY box_id),
events AS (
  SELECT first[1] AS moment, 0 AS kind, first[2] AS id FROM worn JOIN box_storage USING (box_id)
  UNION ALL SELECT min(received_at), 1, seq FROM box_batch GROUP BY seq),
placed AS (SELECT *, row_number() OVER (ORDER BY moment, kind, id) AS n,
                  (SELECT count(*) FROM worker) + (SELECT count(*) FROM box_storage) - (SELECT count(*) FROM box) AS room FROM events),
days AS (SELECT moment::DATE AS day, room, count(*) FILTER (kind = 1 AND n <= room) AS admitted,
                count(*) FILTER (kind = 1 AND n > room) AS refused, count(*) FILTER (kind = 0) AS released FROM placed GROUP BY ALL)
SELECT day, admitted, refused, released, (room - sum(admitted + released) OVER (ORDER BY day))::BIGINT AS headroom,
       room - sum(admitted + released) OVER (ORDER BY day) < 0 AS broken FROM days
