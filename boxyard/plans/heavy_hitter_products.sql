-- Cheese names on at least 1% of box_product rows, with their exact counts.
SELECT product_name AS name, count(*) AS occurrences FROM box_product GROUP BY product_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM box_product)
