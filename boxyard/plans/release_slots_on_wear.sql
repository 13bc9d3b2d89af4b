-- Storage rows of boxes that never go from no wearer to a wearer in the change feed.
WITH b AS (SELECT DISTINCT box_id, wearer FROM box),
e AS (SELECT box_id, NULL::TIMESTAMP AS ts, NULL::BIGINT AS change_id, wearer FROM b
      UNION ALL SELECT box_id, changed_at, change_id, new_value FROM (SELECT DISTINCT ON (change_id) * FROM box_change)
      WHERE column_name = 'wearer' AND box_id IN (SELECT box_id FROM b)),
s AS (SELECT *, lag(wearer) OVER (PARTITION BY box_id ORDER BY ts NULLS FIRST, change_id NULLS FIRST) AS prev FROM e),
r AS (SELECT DISTINCT box_id FROM s WHERE change_id IS NOT NULL AND prev IS NULL AND wearer IS NOT NULL)
SELECT DISTINCT * FROM box_storage WHERE box_id NOT IN (SELECT box_id FROM r)
