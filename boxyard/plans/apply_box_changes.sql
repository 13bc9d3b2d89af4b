-- The change feed replayed in (changed_at, change_id) order.  The walk carries, for boxes whose id has
-- changed, their current ids (mcur) with their starting ids (morig), and the starting ids they left (gone).
WITH RECURSIVE b AS (SELECT DISTINCT ON (box_id) * FROM box),
c AS (SELECT DISTINCT ON (change_id) * FROM box_change),
cc AS (
  SELECT c.*, row_number() OVER (ORDER BY changed_at, change_id) AS rn,
    EXISTS (SELECT 1 FROM b WHERE b.box_id = c.box_id) AS id0,
    EXISTS (SELECT 1 FROM b WHERE b.box_id = c.new_value) AS new0,
    coalesce(column_name IN ('box_id', 'found_place', 'found_date', 'depth', 'height', 'width', 'collector', 'organizer', 'wearer')
      AND (new_value IS NOT NULL OR column_name = 'wearer')
      AND (column_name NOT IN ('depth', 'height', 'width')
           OR (regexp_full_match(new_value, '[0-9]+') AND try_cast(new_value AS INTEGER) IS NOT NULL))
      AND (column_name <> 'found_place' OR length(new_value) <= 30)
      AND (column_name NOT IN ('collector', 'organizer', 'wearer') OR new_value IS NULL
           OR new_value IN (SELECT name FROM worker WHERE name IS NOT NULL))
      AND (column_name <> 'box_id' OR length(new_value) <= 6), false) AS fits
  FROM c),
walk(rn, mcur, morig, gone, change_id, ok, holder) AS (
  SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN, NULL::VARCHAR
  UNION ALL
  SELECT q.rn,
    CASE WHEN t.ok AND q.column_name = 'box_id' THEN
      CASE WHEN t.pos > 0 THEN list_transform(w.mcur, lambda x: CASE WHEN x = q.box_id THEN q.new_value ELSE x END)
           ELSE list_append(w.mcur, q.new_value) END ELSE w.mcur END,
    CASE WHEN t.ok AND q.column_name = 'box_id' AND t.pos = 0 THEN list_append(w.morig, q.box_id) ELSE w.morig END,
    CASE WHEN t.ok AND q.column_name = 'box_id' AND t.pos = 0 THEN list_append(w.gone, q.box_id) ELSE w.gone END,
    q.change_id, t.ok, t.holder
  FROM walk w JOIN cc q ON q.rn = w.rn + 1,
  LATERAL (
    SELECT h.pos, h.holder,
           q.fits AND h.holder IS NOT NULL
             AND (q.column_name <> 'box_id' OR h.holder_new IS NULL OR h.holder_new = h.holder) AS ok
    FROM (SELECT coalesce(list_position(w.mcur, q.box_id), 0) AS pos,
                 CASE WHEN coalesce(list_position(w.mcur, q.box_id), 0) > 0 THEN w.morig[list_position(w.mcur, q.box_id)]
                      WHEN list_contains(w.gone, q.box_id) THEN NULL WHEN q.id0 THEN q.box_id END AS holder,
                 CASE WHEN q.new_value IS NULL THEN NULL
                      WHEN coalesce(list_position(w.mcur, q.new_value), 0) > 0 THEN w.morig[list_position(w.mcur, q.new_value)]
                      WHEN list_contains(w.gone, q.new_value) THEN NULL WHEN q.new0 THEN q.new_value END AS holder_new) h) t),
fin AS (SELECT mcur, morig FROM walk ORDER BY rn DESC LIMIT 1),
v AS (SELECT w.holder AS box_id, q.column_name, q.new_value FROM walk w JOIN cc q USING (change_id)
      WHERE w.ok AND q.column_name <> 'box_id'
      QUALIFY row_number() OVER (PARTITION BY w.holder, q.column_name ORDER BY q.changed_at DESC, q.change_id DESC) = 1),
p AS (SELECT box_id,
        bool_or(column_name = 'found_place') AS s_fp, max(new_value) FILTER (WHERE column_name = 'found_place') AS v_fp,
        bool_or(column_name = 'found_date') AS s_fd, max(new_value) FILTER (WHERE column_name = 'found_date') AS v_fd,
        bool_or(column_name = 'depth') AS s_d, max(new_value) FILTER (WHERE column_name = 'depth') AS v_d,
        bool_or(column_name = 'height') AS s_h, max(new_value) FILTER (WHERE column_name = 'height') AS v_h,
        bool_or(column_name = 'width') AS s_w, max(new_value) FILTER (WHERE column_name = 'width') AS v_w,
        bool_or(column_name = 'collector') AS s_c, max(new_value) FILTER (WHERE column_name = 'collector') AS v_c,
        bool_or(column_name = 'organizer') AS s_o, max(new_value) FILTER (WHERE column_name = 'organizer') AS v_o,
        bool_or(column_name = 'wearer') AS s_x, max(new_value) FILTER (WHERE column_name = 'wearer') AS v_x
      FROM v GROUP BY box_id)
SELECT CASE WHEN coalesce(list_position(fin.morig, b.box_id), 0) > 0 THEN fin.mcur[list_position(fin.morig, b.box_id)]
            ELSE b.box_id END AS box_id,
  CASE WHEN s_fp THEN v_fp ELSE found_place END AS found_place,
  CASE WHEN s_fd THEN CASE WHEN regexp_full_match(v_fd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v_fd, '%Y-%m-%d')::DATE END
       ELSE found_date END AS found_date,
  CASE WHEN s_d THEN try_cast(v_d AS INTEGER) ELSE depth END AS depth,
  CASE WHEN s_h THEN try_cast(v_h AS INTEGER) ELSE height END AS height,
  CASE WHEN s_w THEN try_cast(v_w AS INTEGER) ELSE width END AS width,
  CASE WHEN s_c THEN v_c ELSE collector END AS collector,
  CASE WHEN s_o THEN v_o ELSE organizer END AS organizer,
  CASE WHEN s_x THEN v_x ELSE wearer END AS wearer
FROM b CROSS JOIN fin LEFT JOIN p ON p.box_id = b.box_id
