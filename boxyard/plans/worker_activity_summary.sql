-- Per distinct worker: role, boxes collected, organized, worn, mean intensity of collected boxes.
WITH w AS (SELECT name, min(role) AS role FROM worker WHERE name IS NOT NULL GROUP BY name),
b AS (SELECT DISTINCT box_id, collector, organizer, wearer FROM box),
c AS (SELECT collector AS name, count(DISTINCT box_id) AS n FROM b GROUP BY 1),
o AS (SELECT organizer AS name, count(DISTINCT box_id) AS n FROM b GROUP BY 1),
v AS (SELECT wearer AS name, count(DISTINCT box_id) AS n FROM b GROUP BY 1),
m AS (SELECT b.collector AS name, avg(p.intensity) AS mean_intensity
      FROM (SELECT DISTINCT box_id, product_name FROM box_product) bp
      JOIN (SELECT DISTINCT box_id, collector FROM box) b ON b.box_id = bp.box_id
      JOIN (SELECT DISTINCT name, intensity FROM product) p ON p.name = bp.product_name GROUP BY 1)
SELECT w.name, w.role, coalesce(c.n, 0) AS collected, coalesce(o.n, 0) AS organized,
       coalesce(v.n, 0) AS worn, m.mean_intensity
FROM w LEFT JOIN c ON c.name = w.name LEFT JOIN o ON o.name = w.name LEFT JOIN v ON v.name = w.name
LEFT JOIN m ON m.name = w.name
