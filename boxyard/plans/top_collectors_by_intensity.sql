-- Top three collectors by mean cheese intensity (four decimals, half up), mean above 5.
WITH j AS (
  SELECT b.collector AS name, p.intensity
  FROM (SELECT DISTINCT * FROM box) b
  JOIN (SELECT DISTINCT * FROM box_product) bp ON bp.box_id = b.box_id
  JOIN (SELECT DISTINCT * FROM product) p ON p.name = bp.product_name
), m AS (
  SELECT name, round(avg(intensity::DECIMAL(18,0))::DECIMAL(18,6), 4) AS a FROM j GROUP BY name
)
SELECT name, a::DOUBLE AS avg_intensity FROM m WHERE a > 5 ORDER BY a DESC, name ASC LIMIT 3
