-- Cheese and storage rows whose box is not deleted.
WITH g AS (SELECT DISTINCT key FROM removal_request WHERE target = 'box')
SELECT DISTINCT 'box_product' AS table_name, box_id, product_name AS other FROM box_product WHERE box_id NOT IN (SELECT key FROM g)
UNION ALL
SELECT DISTINCT 'box_storage', box_id, shelf || ':' || rack FROM box_storage WHERE box_id NOT IN (SELECT key FROM g)
