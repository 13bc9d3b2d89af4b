-- Latest change per (box_id, column_name) by (changed_at, change_id).
WITH c AS (SELECT DISTINCT ON (change_id) * FROM box_change)
SELECT box_id, column_name, new_value, changed_at, change_id FROM c
QUALIFY row_number() OVER (PARTITION BY box_id, column_name ORDER BY changed_at DESC, change_id DESC) = 1
