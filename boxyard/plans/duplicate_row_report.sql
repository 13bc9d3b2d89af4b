-- Raw, distinct and repeated whole-row counts of every table and feed.
SELECT *, rows - distinct_rows AS repeated_rows FROM (
SELECT 'worker' AS table_name, (SELECT count(*) FROM worker) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM worker)) AS distinct_rows
UNION ALL
SELECT 'box' AS table_name, (SELECT count(*) FROM box) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM box)) AS distinct_rows
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS distinct_rows
UNION ALL
SELECT 'slot' AS table_name, (SELECT count(*) FROM slot) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM slot)) AS distinct_rows
UNION ALL
SELECT 'box_product' AS table_name, (SELECT count(*) FROM box_product) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM box_product)) AS distinct_rows
UNION ALL
SELECT 'box_storage' AS table_name, (SELECT count(*) FROM box_storage) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM box_storage)) AS distinct_rows
UNION ALL
SELECT 'box_batch' AS table_name, (SELECT count(*) FROM box_batch) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM box_batch)) AS distinct_rows
UNION ALL
SELECT 'box_change' AS table_name, (SELECT count(*) FROM box_change) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM box_change)) AS distinct_rows
UNION ALL
SELECT 'rename_request' AS table_name, (SELECT count(*) FROM rename_request) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM rename_request)) AS distinct_rows
UNION ALL
SELECT 'removal_request' AS table_name, (SELECT count(*) FROM removal_request) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM removal_request)) AS distinct_rows
)
